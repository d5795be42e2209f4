"""The word-count job over the text-line topic of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumen.functions.text import split_fields
from lumen.session import scratch_path
from lumen.sources.files import write_text
from lumen.sources.tables import topic


def word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Case-sensitive counts of tokens split on single spaces.

    Inner empty tokens count as the empty word and trailing ones are dropped;
    an empty line is one empty token.
    """
    words = lines.select(F.explode(split_fields(col, " ", drop_trailing_empty=True)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count the words of the text-line topic and write one ``word<TAB>count`` line per word."""
    counts = word_counts(topic(spark, data_dir, "lines"))
    write_text(counts, output or scratch_path(spark, "word_counts"), "%s\t%d", ["word", "count"])
    return counts


WORD_COUNT_JOB_SQL = """
WITH rec AS (SELECT DISTINCT ON (partition, "offset") value FROM topic_records WHERE topic = 'lines'),
t AS (SELECT CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                  ELSE string_split(rtrim(value, ' '), ' ') END AS w FROM rec)
SELECT word, COUNT(*)::BIGINT AS count FROM (SELECT unnest(w) AS word FROM t) GROUP BY word
"""
