import random
import re

import pytest
from pyspark.sql import functions as F

from lumen.operators import text as tx
from lumen.plans import reviews as rv
from tests.helpers import assert_matches_sql, assert_same_rows, duck

CASES = [
    (rv.review_fields_parsed, rv.REVIEW_FIELDS_PARSED_SQL),
    (rv.venue_sentiment_report, rv.VENUE_SENTIMENT_REPORT_SQL),
    (rv.lexicon_sentiment, rv.LEXICON_SENTIMENT_SQL),
    (rv.lexicon_hit_leaders, rv.LEXICON_HIT_LEADERS_SQL),
    (rv.extreme_reviews, rv.EXTREME_REVIEWS_SQL),
    (rv.length_by_label, rv.LENGTH_BY_LABEL_SQL),
    (rv.term_occurrences, rv.TERM_OCCURRENCES_SQL),
    (rv.review_trigrams, rv.REVIEW_TRIGRAMS_SQL),
    (rv.review_word_frequencies, rv.REVIEW_WORD_FREQUENCIES_SQL),
    (rv.review_tf_idf, rv.REVIEW_TF_IDF_SQL),
    (rv.venue_entity_master, rv.VENUE_ENTITY_MASTER_SQL),
    (rv.venue_review_export, rv.VENUE_REVIEW_EXPORT_SQL),
    (rv.text_naive_bayes_update, rv.TEXT_NAIVE_BAYES_UPDATE_SQL),
    (rv.informative_words, rv.INFORMATIVE_WORDS_SQL),
    (rv.review_rating_distribution, rv.REVIEW_RATING_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_review_jobs_match_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql, digits=8)


def _sentences(text):
    out, start = [], 0
    cuts = [m.end() for m in re.finditer(r"[.!?]+(?=\s)", text)] + [m.start() + 1 for m in re.finditer(r"\n(?=[ \t]*\n)", text)]
    pos = sorted(set(c for c in cuts if 0 < c < len(text))) + [len(text)]
    for p in pos:
        piece = text[start:p]
        s = piece.strip()
        if s:
            lead = len(piece) - len(piece.lstrip())
            out.append((start + lead, start + lead + len(s), s))
        start = p
    return out


def test_split_sentences_against_python(spark):
    # made-up review texts for the test, with odd spacing, runs of punctuation and blank lines
    texts = [(1, "Great room!! Staff was kind. Would return?  yes"), (2, "One.\n\nTwo  \n \n three... four"),
             (3, ""), (4, "   "), (5, "No end punctuation"), (6, "Café été. Über naïve!\tNext")]
    df = spark.createDataFrame(texts, "review_id long, review string")
    got = [(r["review_id"], r["seq"], r["start"], r["end"], r["sentence"]) for r in tx.split_sentences(df, "review_id", "review").collect()]
    want = [(i, k + 1, a, b, s) for i, t in texts for k, (a, b, s) in enumerate(_sentences(t))]
    assert sorted(got) == sorted(want)


def test_naive_bayes_beats_majority(spark, mid_dir):
    data_dir = mid_dir
    out = rv.text_naive_bayes(spark, data_dir).collect()
    train, test = rv.hash_split(rv.labelled(spark, data_dir), "review_id", 0.8)
    assert {r["review_id"] for r in out} == {r["review_id"] for r in test.collect()}
    assert all(0 <= r["probability_1"] <= 1 and r["predicted"] == int(r["probability_1"] >= 0.5) for r in out)
    labels = [r["label"] for r in train.collect()]
    majority = max(set(labels), key=labels.count)
    acc = sum(r["predicted"] == r["label"] for r in out) / len(out)
    base = sum(r["label"] == majority for r in out) / len(out)
    assert acc > base


def test_hashed_classifier_auc(spark, mid_dir):
    data_dir = mid_dir
    out = rv.hashed_text_classifier(spark, data_dir)
    assert rv.review_test_auc(out) >= 0.7
    assert out.where(F.col("predicted") != (F.col("probability_1") >= 0.5).cast("int")).count() == 0


def test_spelling_suggestions_within_two_edits(spark):
    words = spark.createDataFrame([("hotel", 9), ("hotle", 1), ("room", 7), ("rooom", 1), ("zzzzzz", 1), ("hostel", 5)],
                                  "word string, freq long")
    got = {r["word"]: (r["suggestion"], r["distance"]) for r in tx.spelling_suggestions(words).collect()}
    assert got["hotle"] == ("hotel", 2) or got["hotle"][1] <= 2
    assert got["rooom"] == ("room", 1)
    assert "zzzzzz" not in got


def test_spelling_finds_every_word_within_two_edits(spark):
    # made-up words of all lengths around the point where matching changes, each with up to three edits
    rng = random.Random(5)
    frequent = ["".join(rng.choices("abcde", k=n)) for n in [*range(1, 30), 18, 19, 20, 21, 22, 90]]
    rare = set()
    for word in frequent:
        for edits in (1, 2, 2, 3):
            letters = list(word)
            for _ in range(edits):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "y"])
            rare.add("".join(letters))
    rare = {w for w in rare if len(w) >= 3} - set(frequent)
    words = spark.createDataFrame([(w, 9) for w in set(frequent)] + [(w, 1) for w in rare], "word string, freq long")
    got = {r["word"]: r["distance"] for r in tx.spelling_suggestions(words).collect()}
    pairs = spark.createDataFrame([(r, f) for r in rare for f in frequent], "r string, f string")
    want = pairs.groupBy("r").agg(F.min(F.levenshtein("r", "f")).alias("d")).where("d <= 2").collect()
    assert got == {r["r"]: r["d"] for r in want}


def test_sentences_of_empty_and_long_texts(spark):
    # made-up texts
    texts = [(1, None), (2, ""), (3, " \n \n "), (4, "One. " * 3000), (4, "  Again\n\nand é😀! so?")]
    rows = tx.split_sentences(spark.createDataFrame(texts, "id long, text string"), "id", "text").collect()
    long = [r for r in rows if r["sentence"] == "One."]
    assert [(r["seq"], r["start"], r["end"]) for r in long] == [(i + 1, 5 * i, 5 * i + 4) for i in range(3000)]
    assert [(r["id"], r["seq"], r["start"], r["end"], r["sentence"]) for r in rows if r["sentence"] != "One."] == [
        (4, 1, 2, 7, "Again"), (4, 2, 9, 16, "and é😀!"), (4, 3, 17, 20, "so?")]


def test_polarity_subjectivity_bounds(spark, data_dir):
    rows = rv.polarity_subjectivity(spark, data_dir).collect()
    assert rows and all(-1 <= r["polarity"] <= 1 and 0 <= r["subjectivity"] <= 1 for r in rows)
