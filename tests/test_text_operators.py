"""Text operators on small made-up documents with hand-computed answers."""

import math

from lumen.operators import text as tx


def _docs(spark, texts):
    # made-up review texts for the test
    return spark.createDataFrame(list(enumerate(texts, start=1)), "id long, t string")


def test_tf_idf_formula(spark):
    d = _docs(spark, ["Room room clean", "clean bed", "Bed"])
    got = {(r.id, r.term): (r.tf, r.tf_idf) for r in tx.tf_idf(d, "id", "t").collect()}
    assert got[(1, "room")] == (2, 2 * math.log(4 / 2))
    assert got[(2, "clean")] == (1, math.log(4 / 3)) and got[(3, "bed")] == (1, math.log(4 / 3))


def test_trigrams_cross_punctuation_not_documents(spark):
    d = _docs(spark, ["A b. C d", "b c d"])
    got = {r.ngram: (r.occurrences, r.reviews) for r in tx.ngram_counts(d, "id", "t", 3).collect()}
    assert got == {"a b c": (1, 1), "b c d": (2, 2)}


def test_term_occurrences_whole_tokens(spark):
    d = _docs(spark, ["Clean, cleaner CLEAN", "unclean", "clean-clean"])
    got = {r.id: r.occurrences for r in tx.term_occurrences(d, "id", "t", "clean").collect()}
    assert got == {1: 2, 3: 2}
    assert {r.id for r in tx.term_occurrences(d, "id", "t", "Clean", case_sensitive=True).collect()} == {1}


def test_lexicon_duplicates_average_and_case(spark):
    lex = spark.createDataFrame([("Good ", 1), ("good", -1), ("bad", -1)], "word string, sentiment int")
    d = _docs(spark, ["good bad bad", "nothing here", ""])
    pol = {r.id: r.polarity for r in tx.polarity(d, "id", "t", lex).collect()}
    assert pol == {1: (0.0 - 1 - 1) / 3, 2: 0.0, 3: 0.0}


def test_presence_counts_and_update(spark):
    d = spark.createDataFrame([(1, "good good room", 1), (2, "bad room", 0), (3, "good", 1)], "id long, t string, label int")
    full = {(r.label, r.word): r.reviews for r in tx.presence_counts(d, "id", "t", "label").collect()}
    assert full[(1, "good")] == 2 and full[(0, "room")] == 1 and full[(1, None)] == 2
    a = tx.presence_counts(d.where("id < 3"), "id", "t", "label")
    b = tx.presence_counts(d.where("id = 3"), "id", "t", "label")
    merged = {(r.label, r.word): r.reviews for r in tx.merge_counts(a, b).collect()}
    assert merged == full
