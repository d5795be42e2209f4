"""Text analytics as DataFrame operators.

Documents become token rows with ``explode``; lexicons, vocabularies and
model count tables are ordinary DataFrames joined on the token. Per-document
results are aggregates keyed by the document id, and corpus statistics
(document frequency, vocabulary) are keyed by token, so both shuffle evenly
even when one venue or author holds a large share of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.functions.text import letter_tokens, ngram_strings
from lumen.operators.joins import small_side

# The short stop-word list used by word-frequency reports, in the order it is usually written.
SHORT_STOP_WORDS = ["a", "an", "and", "the", "to", "of", "in", "is", "it", "was", "for", "on", "with", "at", "this", "that"]

# Sentence boundaries: after a run of '.', '!' or '?' that is followed by whitespace, and at a blank line.
SENTENCE_BREAK = r"(?<=[.!?])(?=\s)|(?<=\n)(?=[ \t]*\n)"

# Spelling: the longest word that is matched by deleting letters.
SHORT_WORD = 20

# Tokens that flip the polarity of the next lexicon word.
NEGATIONS = ["not", "no", "never", "nor", "cannot"]


def tokens(df: DataFrame, id_cols: Sequence[str], text: str, lower: bool = True, token: str = "token") -> DataFrame:
    """One row per token occurrence (runs of Unicode letters) with its 0-based position."""
    return df.select(*id_cols, F.posexplode(letter_tokens(text, lower)).alias("pos", token))


def remove_stop_words(df: DataFrame, col: str, words: Sequence[str] | None = None) -> DataFrame:
    """Drop stop words (case-insensitive) from a token column of a token-row frame."""
    stop = [w.lower() for w in (words if words is not None else SHORT_STOP_WORDS)]
    return df.where(~F.lower(F.col(col)).isin(stop))


def clean_lexicon(lexicon: DataFrame, word: str = "word", score: str = "sentiment") -> DataFrame:
    """Trimmed, lower-cased lexicon; a word listed more than once scores the mean of its entries."""
    return (lexicon.select(F.lower(F.trim(F.col(word))).alias("token"), F.col(score).cast("double").alias("score"))
            .groupBy("token").agg(F.avg("score").alias("score")))


def lexicon_hits(docs: DataFrame, id_col: str, text: str, lexicon: DataFrame) -> DataFrame:
    """Token occurrences found in the lexicon, with their scores."""
    lex = small_side(clean_lexicon(lexicon))
    return tokens(docs, [id_col], text).join(lex, "token")


def lexicon_scores(docs: DataFrame, id_col: str, text: str, lexicon: DataFrame) -> DataFrame:
    """Per document with at least one lexicon word: matches and the mean matched score."""
    return lexicon_hits(docs, id_col, text, lexicon).groupBy(id_col).agg(
        F.count(F.lit(1)).alias("matches"), F.avg("score").alias("score"),
        F.count_if(F.col("score") > 0).alias("positive_hits"), F.count_if(F.col("score") < 0).alias("negative_hits"))


def polarity(docs: DataFrame, id_col: str, text: str, lexicon: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every document with its polarity: mean matched score, 0 when nothing matches."""
    s = lexicon_scores(docs, id_col, text, lexicon)
    return (docs.select(id_col, *keep).join(s, id_col, "left")
            .withColumn("polarity", F.coalesce(F.col("score"), F.lit(0.0))))


def sentiment_shares(scored: DataFrame, by: Sequence[str], score: str = "polarity") -> DataFrame:
    """Positive, neutral and negative counts by sign of the score, and their percentages."""
    g = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col(score) > 0).alias("positive"),
        F.count_if(F.col(score) == 0).alias("neutral"), F.count_if(F.col(score) < 0).alias("negative"))
    return g.withColumns({f"{k}_pct": F.col(k) * 100.0 / F.col("reviews") for k in ("positive", "neutral", "negative")})


def term_frequencies(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Count of every term in every document."""
    return tokens(docs, [id_col], text, token="term").groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def tf_idf(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """TF-IDF with the smoothed natural-log idf ``ln((N + 1) / (df + 1))``."""
    tf = term_frequencies(docs, id_col, text)
    n = docs.count()
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    return (tf.join(dfreq, "term")
            .withColumn("tf_idf", F.col("tf") * F.log(F.lit(n + 1.0) / (F.col("_df") + 1.0)))
            .select(id_col, "term", "tf", "tf_idf"))


def ngram_counts(docs: DataFrame, id_col: str, text: str, n: int = 3) -> DataFrame:
    """Occurrences and distinct documents of every consecutive token n-gram."""
    # tokens become a column first, so the n-gram lambda reads the array instead of re-tokenizing per element
    toks = docs.select(id_col, letter_tokens(text).alias("_tokens"))
    grams = toks.select(id_col, F.explode(ngram_strings(F.col("_tokens"), n)).alias("ngram"))
    per_doc = grams.groupBy("ngram", id_col).agg(F.count(F.lit(1)).alias("_c"))
    return per_doc.groupBy("ngram").agg(F.sum("_c").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))


def word_frequencies(docs: DataFrame, id_col: str, text: str, stop_words: Sequence[str] | None = None) -> DataFrame:
    t = remove_stop_words(tokens(docs, [id_col], text, token="word"), "word", stop_words)
    per_doc = t.groupBy("word", id_col).agg(F.count(F.lit(1)).alias("_c"))
    return per_doc.groupBy("word").agg(F.sum("_c").alias("occurrences"), F.count(F.lit(1)).alias("reviews"))


def term_occurrences(docs: DataFrame, id_col: str, text: str, term: str, case_sensitive: bool = False) -> DataFrame:
    """Documents holding ``term`` as a whole letter-run token, with the number of occurrences."""
    toks = letter_tokens(text, lower=not case_sensitive)
    t = term if case_sensitive else term.lower()
    n = F.size(F.filter(toks, lambda x: x == t))
    return docs.select(id_col, n.cast("bigint").alias("occurrences")).where("occurrences > 0")


def split_sentences(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row per sentence with zero-based code-point start and exclusive end offsets.

    The text is cut with zero-width boundaries, so the pieces concatenate back to
    the original, and a piece starts where the lengths before it add up to. The
    sums are made within each text's array, so no row leaves its partition.
    """
    pieces = F.split(F.col(text), SENTENCE_BREAK, -1)
    no_starts = F.array().cast("array<int>")
    starts = F.aggregate(
        F.transform(pieces, F.char_length), F.struct(F.lit(0).alias("next"), no_starts.alias("starts")),
        lambda done, n: F.struct((done["next"] + n).alias("next"), F.concat(done["starts"], F.array(done["next"])).alias("starts")),
        lambda done: done["starts"])
    lead = r"^\s*"

    def sentence(piece: Column, start: Column) -> Column:
        return F.struct((start + F.char_length(F.regexp_extract(piece, lead, 0))).alias("start"),
                        F.regexp_replace(piece, r"^\s+|\s+$", "").alias("sentence"))

    found = F.filter(F.zip_with(pieces, starts, sentence), lambda x: x["sentence"] != "")
    return docs.select(id_col, F.posexplode(found).alias("i", "found")).select(
        id_col, (F.col("i") + 1).alias("seq"), "found.start",
        (F.col("found.start") + F.char_length("found.sentence")).alias("end"), "found.sentence")


def sentence_polarity(sentences: DataFrame, keys: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """Polarity in [-1, 1] and subjectivity in [0, 1] per sentence.

    Polarity is the mean lexicon score of matched tokens, a score flipped and
    halved when the previous token is a negation; subjectivity is the share of
    tokens that carry an opinion. Both come out 0 for a sentence without one.
    """
    toks = sentences.select(*keys, F.posexplode(letter_tokens("sentence")).alias("pos", "token"))
    prev = F.lag("token").over(Window.partitionBy(*keys).orderBy("pos"))
    toks = toks.withColumn("prev", prev)
    lex = small_side(clean_lexicon(lexicon))
    hits = toks.join(lex, "token", "left")
    s = F.when(F.col("prev").isin(NEGATIONS), -0.5 * F.col("score")).otherwise(F.col("score"))
    agg = hits.groupBy(*keys).agg(F.avg(s).alias("_p"), F.count("score").alias("_m"), F.count(F.lit(1)).alias("_n"))
    out = sentences.join(agg, list(keys), "left")
    return out.withColumns({
        "polarity": F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce("_p", F.lit(0.0)))),
        "subjectivity": F.coalesce(F.col("_m") / F.col("_n"), F.lit(0.0))}).drop("_p", "_m", "_n")


# ---------------------------------------------------------------- word-presence naive Bayes

def presence_counts(docs: DataFrame, id_col: str, text: str, label: str) -> DataFrame:
    """Model state of a word-presence classifier.

    Rows ``(label, word, reviews)``: documents of the label containing the word
    (counted once per document), plus one row per label with ``word`` NULL
    holding the label's document count.
    """
    words = docs.select(id_col, F.col(label).alias("label"), F.explode(F.array_distinct(letter_tokens(text))).alias("word"))
    per_word = words.groupBy("label", "word").agg(F.count(F.lit(1)).alias("reviews"))
    per_label = docs.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("reviews")).select(
        "label", F.lit(None).cast("string").alias("word"), "reviews")
    return per_word.unionByName(per_label)


def merge_counts(*tables: DataFrame) -> DataFrame:
    """Add count tables together (an incremental update needs only the new rows' counts)."""
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out.groupBy("label", "word").agg(F.sum("reviews").alias("reviews"))


def nb_log_weights(counts: DataFrame, labels: Sequence[int] = (0, 1)) -> tuple[DataFrame, DataFrame]:
    """Per-word log-likelihood adjustments and per-label constants of a Bernoulli model.

    With add-one smoothing ``p = (n_w + 1) / (n + 2)``, a document's log score
    for label c is ``log prior_c + sum_w log(1 - p_wc) + sum_{w present} [log p_wc - log(1 - p_wc)]``.
    The first two terms form a per-label constant; the last is a join on the
    document's distinct words.
    """
    totals = counts.where(F.col("word").isNull()).select("label", F.col("reviews").alias("n_c"))
    words = counts.where(F.col("word").isNotNull())
    vocab = words.select("word").distinct()
    grid = vocab.select("word", F.explode(F.array(*[F.lit(x) for x in labels])).alias("label"))
    grid = grid.join(F.broadcast(totals), "label")
    full = grid.join(words, ["label", "word"], "left").withColumn("n_wc", F.coalesce("reviews", F.lit(0)))
    p = (F.col("n_wc") + 1.0) / (F.col("n_c") + 2.0)
    full = full.withColumns({"log_p": F.log(p), "log_q": F.log(1.0 - p)})
    base = full.groupBy("label").agg(F.sum("log_q").alias("sum_log_q"))
    n_all = F.sum("n_c").over(Window.partitionBy())
    base = (base.join(totals, "label")
            .select("label", (F.log(F.col("n_c") / n_all) + F.col("sum_log_q")).alias("base")))
    adj = full.select("label", "word", (F.col("log_p") - F.col("log_q")).alias("adj"))
    return base, adj


def nb_predict(docs: DataFrame, id_col: str, text: str, counts: DataFrame) -> DataFrame:
    """Probability of label 1 and the predicted label (1 when the probability is at least 0.5)."""
    base, adj = nb_log_weights(counts)
    words = docs.select(id_col, F.explode(F.array_distinct(letter_tokens(text))).alias("word"))
    s = words.join(adj, "word").groupBy(id_col).pivot("label", [0, 1]).agg(F.sum("adj"))
    b = {r["label"]: r["base"] for r in base.collect()}
    out = docs.select(id_col).join(s, id_col, "left")
    l0 = F.lit(b[0]) + F.coalesce(F.col("0"), F.lit(0.0))
    l1 = F.lit(b[1]) + F.coalesce(F.col("1"), F.lit(0.0))
    prob1 = F.lit(1.0) / (F.lit(1.0) + F.exp(l0 - l1))
    return out.select(id_col, prob1.alias("probability_1")).withColumn(
        "predicted", (F.col("probability_1") >= 0.5).cast("int"))


def informative_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """Words with the largest likelihood ratio between the two labels, ranked 1..k."""
    totals = {r["label"]: r["reviews"] for r in counts.where(F.col("word").isNull()).collect()}
    n0, n1 = totals.get(0, 0), totals.get(1, 0)
    w = counts.where(F.col("word").isNotNull()).groupBy("word").pivot("label", [0, 1]).agg(F.first("reviews"))
    p1 = (F.coalesce(F.col("1"), F.lit(0)) + 1.0) / F.lit(n1 + 2.0)
    p0 = (F.coalesce(F.col("0"), F.lit(0)) + 1.0) / F.lit(n0 + 2.0)
    w = w.select("word", p1.alias("p1"), p0.alias("p0"))
    scored = w.select("word", F.when(F.col("p1") >= F.col("p0"), 1).otherwise(0).alias("favoured"),
                      F.greatest(F.col("p1") / F.col("p0"), F.col("p0") / F.col("p1")).alias("ratio"))
    best = scored.orderBy(F.desc("ratio"), F.asc("word")).limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("ratio"), F.asc("word"))).cast("int").alias("rank"),
                       "word", F.col("favoured").cast("int"), "ratio")


# ---------------------------------------------------------------- spelling

def deletion_variants(word: Column, max_deletes: int = 2) -> Column:
    """The word and every string obtained by deleting up to two characters."""
    one = F.transform(F.sequence(F.lit(1), F.char_length(word)),
                      lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word))))
    if max_deletes == 1:
        return F.array_distinct(F.concat(F.array(word), one))
    two = F.flatten(F.transform(one, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(w), F.lit(1))),
        lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.char_length(w))))))
    return F.array_distinct(F.concat(F.array(word), one, two))


def segment_keys(word: Column, shifts: int = 0) -> Column:
    """The thirds of a long word, each with its number and the length of the word.

    With ``shifts``, the strings of this word that could be a third of a word of a
    length up to ``shifts`` away, moved by up to ``shifts`` places.
    """
    moves = [F.lit(i) for i in range(-shifts, shifts + 1)]
    keys = []
    for longer in moves:
        length = F.char_length(word) + longer
        for third in range(3):
            start, end = F.floor(length * third / 3).cast("int"), F.floor(length * (third + 1) / 3).cast("int")
            keys += [F.concat_ws(":", length, F.lit(third), F.substring(word, start + move + 1, end - start)) for move in moves]
    return F.array_distinct(F.array(*keys))


def spelling_suggestions(words: DataFrame, rare_max: int = 1, frequent_min: int = 5, min_length: int = 3) -> DataFrame:
    """For each rare word, the nearest frequent word within two edits, with a confidence.

    ``words`` is ``(word, freq)``. Every candidate is found by an equi-join on
    strings that two words within two edits must share, and ``levenshtein``
    verifies it. For a frequent word of up to ``SHORT_WORD`` letters these are what
    is left after at most two deletions. There would be too many of them for longer
    words. Those are cut into thirds, one of which two edits leave unchanged. The best candidate has
    the smallest distance, then the highest frequency, then the smallest spelling;
    confidence is its frequency share among the candidates at that distance.
    """
    rare = words.where((F.col("freq") <= rare_max) & (F.char_length("word") >= min_length)).select(F.col("word").alias("rare"))
    freq = words.where(F.col("freq") >= frequent_min).select(F.col("word").alias("candidate"), F.col("freq").alias("cand_freq"))
    length, rare_length = F.char_length("candidate"), F.char_length("rare")
    short = (rare.where(rare_length <= SHORT_WORD + 2).withColumn("v", F.explode(deletion_variants(F.col("rare"))))
             .join(freq.where(length <= SHORT_WORD).withColumn("v", F.explode(deletion_variants(F.col("candidate")))), "v"))
    long = (rare.where(rare_length > SHORT_WORD - 2).withColumn("v", F.explode(segment_keys(F.col("rare"), 2)))
            .join(freq.where(length > SHORT_WORD).withColumn("v", F.explode(segment_keys(F.col("candidate")))), "v"))
    pairs = short.unionByName(long).select("rare", "candidate", "cand_freq").distinct()
    pairs = pairs.withColumn("distance", F.levenshtein("rare", "candidate")).where(F.col("distance") <= 2)
    best_d = Window.partitionBy("rare")
    pairs = pairs.withColumn("min_d", F.min("distance").over(best_d)).where(F.col("distance") == F.col("min_d"))
    total = F.sum("cand_freq").over(best_d)
    rank = F.row_number().over(Window.partitionBy("rare").orderBy(F.desc("cand_freq"), F.asc("candidate")))
    ranked = pairs.select("rare", "candidate", "distance", (F.col("cand_freq") / total).alias("confidence"), rank.alias("_r"))
    return ranked.where("_r = 1").select(F.col("rare").alias("word"), F.col("candidate").alias("suggestion"),
                                         F.col("distance").cast("int"), "confidence")


# ---------------------------------------------------------------- language identification

def padded_text(text: Column) -> Column:
    """Lower-cased text with whitespace runs squashed and one space added on each side."""
    return F.concat(F.lit(" "), F.lower(F.regexp_replace(text, r"\s+", " ")), F.lit(" "))


def char_ngrams(t: Column, n: int = 3) -> Column:
    """Character n-grams of an already padded text column (see ``padded_text``)."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(t) - n + 1, F.lit(1))),
                       lambda i: F.substring(t, i, n))


def language_profiles(labelled: DataFrame, text: str, lang: str, n: int = 3) -> DataFrame:
    """Smoothed log-probability of each character n-gram per language (multinomial model)."""
    padded = labelled.select(F.col(lang).alias("lang"), padded_text(F.col(text)).alias("_t"))
    g = padded.select("lang", F.explode(char_ngrams(F.col("_t"), n)).alias("gram"))
    counts = g.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("c"))
    v = counts.select("gram").distinct().count()
    tot = counts.groupBy("lang").agg(F.sum("c").alias("total"))
    return (counts.join(tot, "lang")
            .select("lang", "gram", F.log((F.col("c") + 1.0) / (F.col("total") + F.lit(v + 1.0))).alias("logp"),
                    F.log(1.0 / (F.col("total") + F.lit(v + 1.0))).alias("unseen")))


def detect_language(docs: DataFrame, id_cols: Sequence[str], text: str, profiles: DataFrame, n: int = 3) -> DataFrame:
    """Most likely language per document; unseen n-grams take each language's smoothing floor.

    Each n-gram occurrence meets one row with what the n-gram adds to every language's floor
    (broadcast after a size check), and the sums of a document are its scores.
    """
    floors = {r["lang"]: r["unseen"] for r in profiles.groupBy("lang").agg(F.first("unseen").alias("unseen")).collect()}
    langs = sorted(floors)
    gains = profiles.groupBy("gram").agg(*[F.sum(F.when(F.col("lang") == lg, F.col("logp") - F.col("unseen")).otherwise(0.0)).alias(f"gain_{i}")
                                           for i, lg in enumerate(langs)])
    grams = docs.select(*id_cols, padded_text(F.col(text)).alias("_t")).select(*id_cols, F.explode(char_ngrams(F.col("_t"), n)).alias("gram"))
    sums = grams.join(small_side(gains), "gram", "left").groupBy(*id_cols).agg(
        F.count(F.lit(1)).alias("n_grams"), *[F.coalesce(F.sum(f"gain_{i}"), F.lit(0.0)).alias(f"gain_{i}") for i in range(len(langs))])
    # the least cost, and of equal ones the first language
    best = F.array_min(F.array(*[F.struct((-F.col(f"gain_{i}") - F.col("n_grams") * floors[lg]).alias("cost"), F.lit(lg).alias("lang"))
                                 for i, lg in enumerate(langs)]))
    return sums.select(*id_cols, best.alias("best")).select(*id_cols, F.col("best.lang").alias("predicted_lang"), (-F.col("best.cost")).alias("score"))


def normalize_words(tokens_df: DataFrame, forms: DataFrame, token: str = "token", form_col: str = "word", lemma_col: str = "lemma") -> DataFrame:
    """Map lower-cased tokens to their base form from a dictionary table; unknown tokens map to themselves.

    Dictionary words are trimmed and lower-cased. Where that makes entries equal, the
    one that was written so already counts, then the smallest base form.
    """
    word = F.lower(F.trim(F.col(form_col)))
    choice = F.struct(F.col(form_col) != word, F.lower(F.trim(F.col(lemma_col))).alias("lemma"))
    known = small_side(forms.groupBy(word.alias(token)).agg(F.min(choice)["lemma"].alias("_lemma")))
    return tokens_df.join(known, token, "left").withColumn("lemma", F.coalesce("_lemma", F.col(token))).drop("_lemma")
