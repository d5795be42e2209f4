import pytest
from pyspark.sql import functions as F

from lumen.operators import text as tx
from tests.helpers import duck


def test_parse_tweets_handles_dirty_payloads(spark):
    from lumen.streaming.sources import parse_tweets
    # made-up message-log payloads for the test: escaped and raw accents, a null user, truncated JSON
    rows = [(0, 1, '{"text": "caf\\u00e9", "user": {"screen_name": "ann"}}'), (0, 2, '{"text": "café", "user": {"screen_name": "ann"}}'),
            (0, 3, '{"text": "x", "user": null}'), (0, 4, '{"text": "trunc'), (0, 5, 'not json')]
    df = spark.createDataFrame([(p, o, v) for p, o, v in rows], "partition int, offset long, value string") \
        .withColumn("ts", F.current_timestamp())
    got = {r["offset"]: (r["author"], r["text"]) for r in parse_tweets(df).collect()}
    assert got[1] == got[2] == ("ann", "café")
    assert got[3] == (None, "x") and got[4] == (None, None) and got[5] == (None, None)


def test_clean_social_text_example(spark):
    from lumen.functions.text import clean_social_text
    df = spark.createDataFrame([("@a_b ok! http://x.example/1",), (None,)], "t string")
    assert [r[0] for r in df.select(clean_social_text("t")).collect()] == ["b ok", None]


def test_language_scores_are_summed_once_per_document(spark):
    docs = spark.createDataFrame([(1, "the cat", "en"), (2, "die katze", "de"), (3, "the", None), (4, "", None)], "id int, text string, lang string")
    found = tx.detect_language(docs, ["id"], "text", tx.language_profiles(docs.where("lang is not null"), "text", "lang"))
    assert {r.id: r.predicted_lang for r in found.collect()} == {1: "en", 2: "de", 3: "en", 4: "en"}
    # one join builds the profiles and one uses them; languages are not ranked by a sort
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2 and "Window" not in plan
