"""Readers and writers checked by round trips through a fresh folder."""

import os
import tempfile

from pyspark.sql import functions as F


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _fresh():
    return tempfile.mkdtemp(prefix="lumen-test-")


def test_csv_round_trip_with_awkward_text(spark):
    # made-up rows for the test: separators, quotes, line breaks, blanks at the ends, empty and NULL text
    df = spark.createDataFrame([(1, 'a,b "q"\nline'), (2, "  padded  "), (3, ""), (4, None)], "id long, t string")
    out = os.path.join(_fresh(), "csv")
    opts = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}
    df.write.options(header="true", escape='"', **opts).csv(out)
    back = spark.read.schema("id long, t string").options(header="true", escape='"', multiLine="true", **opts).csv(out)
    assert _rows(back, ["id", "t"]) == _rows(df, ["id", "t"])


def test_checkpoint_root_reads_the_session_setting(spark):
    from lumen.session import CHECKPOINT_CONF, checkpoint_root, scratch_path
    before = checkpoint_root(spark)
    assert spark.conf.get(CHECKPOINT_CONF) == before
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(before.rstrip("/")) and b.startswith(before.rstrip("/"))
    assert checkpoint_root(spark) == before
