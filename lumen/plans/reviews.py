"""Venue-review jobs: parsing, lexicon sentiment, term statistics and classifiers.

Reviews are free text with one venue holding about a tenth of them. Token-level
work is keyed by review id or by token; per-venue rankings use windows whose
rank limit Spark applies before the shuffle, so the hot venue sends at most k
rows per partition.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, IDF, RegexTokenizer, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.functions.dates import parse_date
from lumen.functions.numbers import rating_of_five
from lumen.ml.evaluation import auc_value
from lumen.ml.tuning import fit_cached
from lumen.operators import text as tx
from lumen.operators.ordering import top_k, top_k_per_group
from lumen.operators.windows import add_row_index
from lumen.session import scratch_path
from lumen.sources.files import from_records, replace_table, write_json
from lumen.sources.tables import load

log = logging.getLogger(__name__)

REVIEW_DATE_FORMATS = ("MMMM d, yyyy", "yyyy-MM-dd")
# CSV settings under which any text (blanks at the ends, quotes, tabs, line breaks, empty strings)
# survives a round trip; NULL is written as the conventional \N marker so it stays apart from ''
# (a text made of exactly that marker reads back as NULL).
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\\N"}
EXPORT_COLUMNS = ["review_id", "venue_name", "review_date", "rating", "title", "review"]


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "venue_reviews")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "word_lexicon")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews(spark, data_dir).where(F.col("label").isin(0, 1))


def hash_split(df: DataFrame, key: str, train_share: float, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Repeatable split by a hash of the key: independent of partitioning and reruns."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(10000))
    cut = int(round(train_share * 10000))
    return df.where(bucket < cut), df.where(bucket >= cut)


# ---------------------------------------------------------------- parsing

def typed_reviews(r: DataFrame) -> DataFrame:
    """The reviews with their date as ``review_day`` and their rating as ``stars``; NULL where unreadable."""
    return r.withColumns({"review_day": parse_date("review_date", *REVIEW_DATE_FORMATS), "stars": rating_of_five("rating")})


def review_fields_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review dates and star ratings, and days since the venue's previous dated review.

    Reviews on one date are consecutive in (date, review_id) order, so only the
    first review of each (venue, date) looks back to an earlier date; later
    ones are 0 days from their predecessor. The look-back is a window over
    each venue's distinct dates, not over its reviews.
    """
    r = typed_reviews(reviews(spark, data_dir)).select("review_id", "venue_name", "review_day", "stars")
    days = r.where(F.col("review_day").isNotNull()).groupBy("venue_name", "review_day").agg(
        F.min("review_id").alias("first_id"))
    w = Window.partitionBy("venue_name").orderBy("review_day")
    days = days.withColumn("prev_day", F.lag("review_day").over(w))
    j = r.join(days, ["venue_name", "review_day"], "left")
    gap = F.when(F.col("review_day").isNull(), F.lit(None)) \
        .when(F.col("review_id") == F.col("first_id"), F.datediff("review_day", "prev_day")) \
        .otherwise(F.lit(0))
    return j.select("review_id", "venue_name", "review_day", "stars", gap.cast("int").alias("days_since_prev"))


REVIEW_FIELDS_PARSED_SQL = """
WITH r AS (SELECT review_id, venue_name,
                  COALESCE(try_strptime(review_date, '%B %-d, %Y')::DATE, TRY_CAST(try_strptime(review_date, '%Y-%m-%d') AS DATE)) AS review_day,
                  TRY_CAST(NULLIF(regexp_extract(rating, '^\\s*([0-9]+) of 5', 1), '') AS INTEGER) AS stars FROM venue_reviews),
d AS (SELECT *, LAG(review_day) OVER (PARTITION BY venue_name ORDER BY review_day, review_id) AS prev FROM r WHERE review_day IS NOT NULL)
SELECT r.review_id, r.venue_name, r.review_day, r.stars, (d.review_day - d.prev)::INTEGER AS days_since_prev
FROM r LEFT JOIN d ON r.review_id = d.review_id
"""


# ---------------------------------------------------------------- lexicon sentiment

def review_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity of every review text (owner replies are a separate column and never scored)."""
    return tx.polarity(reviews(spark, data_dir), "review_id", "review", lexicon(spark, data_dir), keep=["venue_name"])


def venue_sentiment_report(spark: SparkSession, data_dir: str, table: str = "review_scores") -> DataFrame:
    """Positive, neutral and negative review counts and shares per venue; per-review scores saved."""
    scored = review_polarity(spark, data_dir).select("review_id", "venue_name", "polarity")
    saved = replace_table(scored, table, fmt="parquet", path=scratch_path(spark, table))
    return tx.sentiment_shares(saved, ["venue_name"], "polarity")


_LEX_SQL = """
WITH lex AS (SELECT lower(trim(word)) AS token, AVG(sentiment) AS score FROM word_lexicon GROUP BY 1),
tok AS (SELECT review_id, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS token FROM venue_reviews),
hits AS (SELECT review_id, COUNT(*) AS matches, AVG(score) AS score,
                COUNT(*) FILTER (WHERE score > 0) AS pos_hits, COUNT(*) FILTER (WHERE score < 0) AS neg_hits
         FROM tok JOIN lex USING (token) GROUP BY review_id),
pol AS (SELECT r.review_id, r.venue_name, COALESCE(h.score, 0) AS polarity FROM venue_reviews r LEFT JOIN hits h USING (review_id))
"""

VENUE_SENTIMENT_REPORT_SQL = _LEX_SQL + """
SELECT venue_name, COUNT(*)::BIGINT AS reviews, COUNT(*) FILTER (WHERE polarity > 0)::BIGINT AS positive,
       COUNT(*) FILTER (WHERE polarity = 0)::BIGINT AS neutral, COUNT(*) FILTER (WHERE polarity < 0)::BIGINT AS negative,
       100.0 * COUNT(*) FILTER (WHERE polarity > 0) / COUNT(*) AS positive_pct,
       100.0 * COUNT(*) FILTER (WHERE polarity = 0) / COUNT(*) AS neutral_pct,
       100.0 * COUNT(*) FILTER (WHERE polarity < 0) / COUNT(*) AS negative_pct
FROM pol GROUP BY venue_name
"""


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tx.lexicon_scores(reviews(spark, data_dir), "review_id", "review", lexicon(spark, data_dir))
    return s.select("review_id", "matches", "score", (F.col("score") > 0).cast("int").alias("predicted"))


LEXICON_SENTIMENT_SQL = _LEX_SQL + """
SELECT review_id, matches::BIGINT AS matches, score, (score > 0)::INTEGER AS predicted FROM hits
"""


def lexicon_hit_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    s = tx.lexicon_scores(reviews(spark, data_dir), "review_id", "review", lexicon(spark, data_dir))
    parts = []
    for side, col in (("positive", "positive_hits"), ("negative", "negative_hits")):
        best = top_k(s.where(F.col(col) > 0).select("review_id", F.col(col).alias("hits")),
                     [F.desc("hits"), F.asc("review_id")], k)
        parts.append(best.select(F.lit(side).alias("side"), "rank", "review_id", "hits"))
    return parts[0].unionByName(parts[1])


LEXICON_HIT_LEADERS_SQL = _LEX_SQL + """
SELECT side, rank::INTEGER AS rank, review_id, hits::BIGINT AS hits FROM (
  SELECT 'positive' AS side, review_id, pos_hits AS hits, ROW_NUMBER() OVER (ORDER BY pos_hits DESC, review_id) AS rank FROM hits WHERE pos_hits > 0
  UNION ALL
  SELECT 'negative', review_id, neg_hits, ROW_NUMBER() OVER (ORDER BY neg_hits DESC, review_id) FROM hits WHERE neg_hits > 0)
WHERE rank <= 10
"""


def extreme_reviews(spark: SparkSession, data_dir: str, k: int = 11) -> DataFrame:
    """Per venue, the k lowest- and k highest-polarity reviews, ties by review id."""
    p = review_polarity(spark, data_dir).select("venue_name", "review_id", "polarity")
    neg = top_k_per_group(p, ["venue_name"], [F.asc("polarity"), F.asc("review_id")], k)
    pos = top_k_per_group(p, ["venue_name"], [F.desc("polarity"), F.asc("review_id")], k)
    return (neg.select("venue_name", F.lit("negative").alias("side"), "rank", "review_id", "polarity")
            .unionByName(pos.select("venue_name", F.lit("positive").alias("side"), "rank", "review_id", "polarity")))


EXTREME_REVIEWS_SQL = _LEX_SQL + """
SELECT venue_name, side, rank::INTEGER AS rank, review_id, polarity FROM (
  SELECT venue_name, 'negative' AS side, review_id, polarity, ROW_NUMBER() OVER (PARTITION BY venue_name ORDER BY polarity, review_id) AS rank FROM pol
  UNION ALL
  SELECT venue_name, 'positive', review_id, polarity, ROW_NUMBER() OVER (PARTITION BY venue_name ORDER BY polarity DESC, review_id) FROM pol)
WHERE rank <= 11
"""


# ---------------------------------------------------------------- term statistics

def length_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.char_length("review")).alias("mean_chars"))


LENGTH_BY_LABEL_SQL = """
SELECT label, COUNT(*)::BIGINT AS reviews, AVG(length(review)) AS mean_chars FROM venue_reviews GROUP BY label
"""


def term_occurrences(spark: SparkSession, data_dir: str, term: str = "clean", case_sensitive: bool = False) -> DataFrame:
    return tx.term_occurrences(reviews(spark, data_dir), "review_id", "review", term, case_sensitive)


TERM_OCCURRENCES_SQL = """
SELECT review_id, len(list_filter(regexp_extract_all(lower(review), '\\p{L}+'), lambda t: t = 'clean'))::BIGINT AS occurrences
FROM venue_reviews WHERE len(list_filter(regexp_extract_all(lower(review), '\\p{L}+'), lambda t: t = 'clean')) > 0
"""


def review_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.ngram_counts(reviews(spark, data_dir), "review_id", "review", 3)


REVIEW_TRIGRAMS_SQL = """
WITH t AS (SELECT review_id, regexp_extract_all(lower(review), '\\p{L}+') AS s FROM venue_reviews),
g AS (SELECT review_id, s[i] || ' ' || s[i + 1] || ' ' || s[i + 2] AS ngram
      FROM t, LATERAL (SELECT unnest(range(1, len(s) - 1)) AS i) WHERE len(s) >= 3)
SELECT ngram, COUNT(*)::BIGINT AS occurrences, COUNT(DISTINCT review_id)::BIGINT AS reviews FROM g GROUP BY ngram
"""


def review_word_frequencies(spark: SparkSession, data_dir: str, stop_words=None) -> DataFrame:
    return tx.word_frequencies(reviews(spark, data_dir), "review_id", "review", stop_words)


REVIEW_WORD_FREQUENCIES_SQL = """
WITH t AS (SELECT review_id, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS word FROM venue_reviews)
SELECT word, COUNT(*)::BIGINT AS occurrences, COUNT(DISTINCT review_id)::BIGINT AS reviews FROM t
WHERE word NOT IN ('a', 'an', 'and', 'the', 'to', 'of', 'in', 'is', 'it', 'was', 'for', 'on', 'with', 'at', 'this', 'that')
GROUP BY word
"""


def review_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.tf_idf(reviews(spark, data_dir), "review_id", "review")


REVIEW_TF_IDF_SQL = """
WITH t AS (SELECT review_id, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS term FROM venue_reviews),
tf AS (SELECT review_id, term, COUNT(*) AS tf FROM t GROUP BY 1, 2),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM venue_reviews)
SELECT review_id, term, tf::BIGINT AS tf, tf * LN((n + 1.0) / (df + 1.0)) AS tf_idf FROM tf JOIN df USING (term), n
"""


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.split_sentences(reviews(spark, data_dir), "review_id", "review")


def polarity_subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity per review sentence from the weighted word lexicon."""
    s = split_sentences(spark, data_dir)
    return tx.sentence_polarity(s, ["review_id", "seq"], lexicon(spark, data_dir)).select(
        "review_id", "seq", "sentence", "polarity", "subjectivity")


def venue_entity_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per venue entity (trimmed, lower-cased name) with a surrogate id and counts."""
    r = reviews(spark, data_dir).withColumn("venue_key", F.lower(F.trim("venue_name")))
    spell = r.groupBy("venue_key", "venue_name").agg(F.count(F.lit(1)).alias("_n"))
    best = top_k_per_group(spell, ["venue_key"], [F.desc("_n"), F.asc("venue_name")], 1).select("venue_key", "venue_name")
    counts = r.groupBy("venue_key").agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("city").alias("cities"))
    ent = counts.join(best, "venue_key")
    ent = add_row_index(ent, [F.col("venue_key")], "venue_id")
    return ent.select((F.col("venue_id") + 1).cast("bigint").alias("venue_id"), "venue_key", "venue_name", "reviews", "cities")


VENUE_ENTITY_MASTER_SQL = """
WITH r AS (SELECT *, lower(trim(venue_name)) AS venue_key FROM venue_reviews),
s AS (SELECT venue_key, venue_name, ROW_NUMBER() OVER (PARTITION BY venue_key ORDER BY COUNT(*) DESC, venue_name) AS rn
      FROM r GROUP BY 1, 2),
c AS (SELECT venue_key, COUNT(*) AS reviews, COUNT(DISTINCT city) AS cities FROM r GROUP BY 1)
SELECT (ROW_NUMBER() OVER (ORDER BY c.venue_key))::BIGINT AS venue_id, c.venue_key, s.venue_name,
       c.reviews::BIGINT AS reviews, c.cities::BIGINT AS cities
FROM c JOIN s ON c.venue_key = s.venue_key AND s.rn = 1
"""


def venue_review_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write reviews (owner replies left out) as CSV with a header, one folder per venue; read them back."""
    out = output or scratch_path(spark, "review_export")
    r = reviews(spark, data_dir).select(*EXPORT_COLUMNS)
    spread = F.pmod(F.xxhash64("review_id"), F.lit(8))
    (r.repartition("venue_name", spread).write.mode("errorifexists").partitionBy("venue_name")
     .options(**CSV_OPTIONS).csv(out))
    schema = "review_id bigint, review_date string, rating string, title string, review string, venue_name string"
    back = spark.read.schema(schema).options(**CSV_OPTIONS).option("basePath", out).csv(out)
    return back.select(*EXPORT_COLUMNS)


VENUE_REVIEW_EXPORT_SQL = """
SELECT review_id, venue_name, review_date, rating, title, review FROM venue_reviews
"""


# ---------------------------------------------------------------- word-presence naive Bayes

def review_counts(docs: DataFrame) -> DataFrame:
    return tx.presence_counts(docs, "review_id", "review", "label")


def text_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-presence naive Bayes: train on 80% of labelled reviews, score the other 20%."""
    train, test = hash_split(labelled(spark, data_dir), "review_id", 0.8)
    scored = tx.nb_predict(test, "review_id", "review", review_counts(train))
    return test.select("review_id", "label").join(scored, "review_id").select(
        "review_id", "label", F.col("predicted").cast("int"), "probability_1")


def _dated_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled(spark, data_dir).withColumn("review_day", parse_date("review_date", *REVIEW_DATE_FORMATS)) \
        .where(F.col("review_day").isNotNull())


def text_naive_bayes_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviews before 2022, then add the later ones to the count table without a refit."""
    d = _dated_labelled(spark, data_dir)
    first = review_counts(d.where(F.col("review_day") < F.lit("2022-01-01").cast("date")))
    later = review_counts(d.where(F.col("review_day") >= F.lit("2022-01-01").cast("date")))
    return tx.merge_counts(first, later).select(F.col("label").cast("int"), "word", F.col("reviews").cast("bigint"))


TEXT_NAIVE_BAYES_UPDATE_SQL = """
WITH d AS (SELECT * FROM venue_reviews WHERE label IN (0, 1)
           AND COALESCE(try_strptime(review_date, '%B %-d, %Y'), try_strptime(review_date, '%Y-%m-%d')) IS NOT NULL),
w AS (SELECT DISTINCT review_id, label, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS word FROM d)
SELECT label, word, COUNT(*)::BIGINT AS reviews FROM w GROUP BY 1, 2
UNION ALL SELECT label, NULL, COUNT(*)::BIGINT FROM d GROUP BY 1
"""


def informative_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return tx.informative_words(review_counts(labelled(spark, data_dir)), k)


INFORMATIVE_WORDS_SQL = """
WITH d AS (SELECT * FROM venue_reviews WHERE label IN (0, 1)),
n AS (SELECT COUNT(*) FILTER (WHERE label = 1) AS n1, COUNT(*) FILTER (WHERE label = 0) AS n0 FROM d),
w AS (SELECT DISTINCT review_id, label, unnest(regexp_extract_all(lower(review), '\\p{L}+')) AS word FROM d),
c AS (SELECT word, COUNT(*) FILTER (WHERE label = 1) AS c1, COUNT(*) FILTER (WHERE label = 0) AS c0 FROM w GROUP BY word),
p AS (SELECT word, (c1 + 1.0) / (n1 + 2.0) AS p1, (c0 + 1.0) / (n0 + 2.0) AS p0 FROM c, n)
SELECT rank::INTEGER AS rank, word, favoured, ratio FROM (
  SELECT word, CASE WHEN p1 >= p0 THEN 1 ELSE 0 END AS favoured, GREATEST(p1 / p0, p0 / p1) AS ratio,
         ROW_NUMBER() OVER (ORDER BY GREATEST(p1 / p0, p0 / p1) DESC, word) AS rank FROM p) WHERE rank <= 5
"""


# ---------------------------------------------------------------- Spark ML text classifiers

def hashed_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize, remove stop words, hash term counts, fit a logistic model; score held-out reviews."""
    data = labelled(spark, data_dir).select("review_id", "review", F.col("label").cast("double").alias("y"))
    train, test = hash_split(data, "review_id", 0.7)
    pipe = Pipeline(stages=[
        Tokenizer(inputCol="review", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="kept"),
        HashingTF(inputCol="kept", outputCol="features", numFeatures=1 << 18),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.01, maxIter=10)])
    model = fit_cached(pipe, train)
    out = model.transform(test)
    return out.select("review_id", F.col("y").cast("int").alias("label"),
                      vector_to_array("probability")[1].alias("probability_1"),
                      F.col("prediction").cast("int").alias("predicted"))


def tweet_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    from lumen.plans.tweets import parsed_tweets
    return parsed_tweets(spark, data_dir).where(F.col("text").isNotNull())


#: CountVectorizer keeps its most frequent terms; this many is all that reach the document frequency.
EVERY_TERM = (1 << 31) - 1


def tfidf_text_classifier(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """TF-IDF features (vocabulary and IDF fitted on training reviews only) and an elastic-net
    logistic model, applied to held-out reviews and to the tweet texts. How many weights the
    penalty set to zero is written to ``report`` as JSON."""
    data = labelled(spark, data_dir).select("review_id", F.col("review").alias("text"), F.col("label").cast("double").alias("y"))
    train, test = hash_split(data, "review_id", 0.7)
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        CountVectorizer(inputCol="words", outputCol="tf", minDF=5.0, vocabSize=EVERY_TERM),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", regParam=0.02, elasticNetParam=0.3)])
    model = fit_cached(pipe, train)
    weights = model.stages[-1].coefficients.toArray()
    zero_share = float((weights == 0).mean()) if len(weights) else 0.0
    log.info("tfidf classifier: %d weights, share exactly zero %.4f", len(weights), zero_share)
    write_json(from_records(spark, [(len(weights), zero_share)], "weights int, zero_share double"), report or scratch_path(spark, "tfidf_weights"))
    rev = model.transform(test).select(
        F.lit("review").alias("source"), F.lit(None).cast("int").alias("partition"), F.col("review_id").alias("id"),
        vector_to_array("probability")[1].alias("probability_1"), F.col("prediction").cast("int").alias("predicted"))
    tw = model.transform(tweet_texts(spark, data_dir).select("partition", "offset", "text")).select(
        F.lit("tweet").alias("source"), "partition", F.col("offset").alias("id"),
        vector_to_array("probability")[1].alias("probability_1"), F.col("prediction").cast("int").alias("predicted"))
    return rev.unionByName(tw)


def review_test_auc(scored: DataFrame) -> float | None:
    return auc_value(scored, "label", "probability_1")


def normalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every review with its base form from the lemma dictionary."""
    words = tx.tokens(reviews(spark, data_dir), ["review_id"], "review")
    return tx.normalize_words(words, load(spark, data_dir, "word_forms")).select("review_id", "pos", "token", "lemma")


NORMALIZE_WORDS_SQL = r"""
WITH d AS (SELECT lower(trim(word)) AS token, arg_min(lower(trim(lemma)), (word <> lower(trim(word)), lower(trim(lemma)))) AS lemma FROM word_forms GROUP BY 1),
t AS (SELECT review_id, regexp_extract_all(lower(review), '\p{L}+') AS w FROM venue_reviews),
tok AS (SELECT review_id, unnest(range(len(w))) AS pos, unnest(w) AS token FROM t)
SELECT review_id, pos::INTEGER AS pos, token, COALESCE(lemma, token) AS lemma FROM tok LEFT JOIN d USING (token)
"""


# ---------------------------------------------------------------- spelling

def review_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tx.tokens(reviews(spark, data_dir), ["review_id"], "review", token="word")
    return t.groupBy("word").agg(F.count(F.lit(1)).alias("freq"))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word seen once, the nearest word seen at least five times within two edits."""
    return tx.spelling_suggestions(review_vocabulary(spark, data_dir), rare_max=1, frequent_min=5)


def review_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per venue and star rating (NULL when the rating is missing or unreadable), with each
    count's share of the venue's reviews, to show the rating mix beside lexicon sentiment."""
    r = reviews(spark, data_dir).select("venue_name", rating_of_five("rating").alias("stars"))
    cells = r.groupBy("venue_name", "stars").agg(F.count(F.lit(1)).alias("reviews"))
    totals = cells.groupBy("venue_name").agg(F.sum("reviews").alias("_t"))
    return cells.join(totals, "venue_name").select(
        "venue_name", "stars", "reviews", (F.col("reviews") * 100.0 / F.col("_t")).alias("share_pct"))


REVIEW_RATING_DISTRIBUTION_SQL = """
WITH r AS (SELECT venue_name, TRY_CAST(NULLIF(regexp_extract(rating, '^\\s*([0-9]+) of 5', 1), '') AS INTEGER) AS stars
           FROM venue_reviews),
c AS (SELECT venue_name, stars, COUNT(*) AS reviews FROM r GROUP BY 1, 2)
SELECT venue_name, stars, reviews::BIGINT AS reviews, 100.0 * reviews / SUM(reviews) OVER (PARTITION BY venue_name) AS share_pct FROM c
"""
