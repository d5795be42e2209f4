"""A learned quality score for texts, from random-indexing word vectors.

Every word has a fixed sparse random vector. A word's meaning vector is the sum
of the random vectors of its neighbours over the whole corpus, which needs one
pass and no iterations. A text is described by the mean and the spread of its
words' vectors: noise such as menus, symbols or repeated words lies apart from
prose. A small two-layer network learns the labels from these descriptions, and
its output is divided by a temperature so that scores can be read as probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.session import cut_lineage

#: Runs of letters and digits, and runs of other visible characters.
TOKEN = re.compile(r"\w+|[^\w\s]+")
BLANK = re.compile(r"\s")
#: Words share this many slots by their checksum, so that the vectors have a fixed size (8 MB).
SLOTS, WIDTH = 1 << 15, 64
#: Neighbours' random vectors have this many entries of 1 or -1.
ENTRIES = 2
#: Slots that travel together when partial sums are added up.
BLOCK = 64
#: The sums of this many neighbouring tasks are added up first, then those of all such groups.
SPREAD = 64
STORED_WORDS = 200_000
PIECE_CHARS = 1_000_000
FLUSH_WORDS = 400_000
FEATURES = 2 * WIDTH + 2


class Slots(dict):
    """The slot of each word, its checksum; short words are remembered, up to ``STORED_WORDS`` at a time."""

    def __missing__(self, word: str) -> int:
        slot = zlib.crc32(word.encode()) % SLOTS
        if len(word) <= 40:
            if len(self) >= STORED_WORDS:
                self.clear()
            self[word] = slot
        return slot


def word_slots(text: str, known: Slots) -> Iterator[np.ndarray]:
    """The slots of the text's words in order, in pieces that end between words."""
    start = 0
    while start < len(text):
        blank = BLANK.search(text, start + PIECE_CHARS)
        end = blank.start() if blank else len(text)
        words = TOKEN.findall(text, start, end)
        if words:
            yield np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        start = end


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    """``block, spread, sums`` with the sums of equal keys added up. A task holds one running sum per block."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for frame in frames:
            for block, spread, sums in zip(frame["block"], frame["spread"] if "spread" in keys else [0] * len(frame), frame["sums"]):
                now = np.frombuffer(sums, np.int64)
                total[block, spread] = total[block, spread] + now if (block, spread) in total else now
        yield pd.DataFrame([(b, s, v.tobytes()) for (b, s), v in total.items()], columns=["block", "spread", "sums"])

    return parts.repartition(*keys).mapInPandas(add, parts.schema)


def word_vectors(docs: DataFrame, text_col: str = "text", seed: int = 0) -> np.ndarray:
    """A vector of length 1 for each slot, from the neighbours of its words in all texts. Slots without words are zero."""
    draw = np.random.default_rng(seed)
    places, signs = draw.integers(0, WIDTH, (SLOTS, ENTRIES)), draw.choice([-1, 1], (SLOTS, ENTRIES))

    def neighbours(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, waiting, n, known = np.zeros(SLOTS * WIDTH, np.int64), [], 0, Slots()

        def flush() -> None:
            slots = np.concatenate(waiting)
            left, right = slots[:-1], slots[1:]
            inside = (left >= 0) & (right >= 0)
            left, right = left[inside], right[inside]
            word, other = np.concatenate([left, right]), np.concatenate([right, left])
            at = word[:, None] * WIDTH + places[other]
            np.add(sums, np.bincount(at.ravel(), signs[other].ravel(), SLOTS * WIDTH).astype(np.int64), out=sums)

        for frame in frames:
            for text in frame["text"]:
                for slots in word_slots(text, known):
                    waiting.append(slots)
                    n += len(slots)
                    if n >= FLUSH_WORDS:
                        flush()
                        waiting, n = [slots[-1:]], 1
                waiting.append(np.array([-1]))
        if n:
            flush()
        blocks = sums.reshape(-1, BLOCK * WIDTH)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pd.DataFrame({"block": used, "sums": [blocks[b].tobytes() for b in used]})

    partial = (docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text")).mapInPandas(neighbours, "block long, sums binary")
               .select("block", F.floor(F.spark_partition_id() / SPREAD).alias("spread"), "sums"))
    vectors = np.zeros((SLOTS // BLOCK, BLOCK * WIDTH))
    for row in _added(_added(partial, "block", "spread"), "block").collect():  # as many rows as blocks
        vectors[row["block"]] = np.frombuffer(row["sums"], np.int64)
    vectors = vectors.reshape(SLOTS, WIDTH)
    used = vectors.any(axis=1)
    vectors[used] /= np.linalg.norm(vectors[used], axis=1, keepdims=True)
    # what all words have in common tells nothing
    vectors[used] -= vectors[used].mean(axis=0) if used.any() else 0
    vectors[used] /= np.maximum(np.linalg.norm(vectors[used], axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def described(text: str, vectors: np.ndarray, known: Slots) -> np.ndarray:
    """Mean and deviation of the words' vectors, the length of the mean, and the logarithm of the number of words."""
    n, total, squares = 0, np.zeros(WIDTH), np.zeros(WIDTH)
    for slots in word_slots(text, known):
        words, times = np.unique(slots, return_counts=True)
        here = vectors[words].astype(float)
        n, total, squares = n + len(slots), total + times @ here, squares + times @ (here * here)
    mean = total / max(n, 1)
    return np.concatenate([mean, np.sqrt(np.maximum(squares / max(n, 1) - mean * mean, 0)), [np.linalg.norm(mean), np.log1p(n) / 5]])


@dataclass(frozen=True)
class Network:
    """One hidden layer on standardised features; ``temperature`` is fitted on rows that the weights have not seen."""
    mean: np.ndarray
    deviation: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        inner, bias, outer, offset = self.weights
        return np.maximum(((x - self.mean) / self.deviation) @ inner + bias, 0) @ outer + offset

    def probability(self, x: np.ndarray) -> np.ndarray:
        return probability(self.output(x) / self.temperature)


def probability(output: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(output / 2))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 1500, rate: float = 0.01, decay: float = 1e-3, seed: int = 0) -> Network:
    """Fit by Adam on the cross-entropy. Every fifth row only serves to find the temperature.

    Without rows the network answers 0.5 for everything.
    """
    draw, d = np.random.default_rng(seed), x.shape[1]
    weights = [draw.normal(0, d ** -0.5, (d, hidden)), np.zeros(hidden), draw.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    if not len(x):
        return Network(np.zeros(d), np.ones(d), tuple(0 * w for w in weights))
    kept = np.arange(len(x)) % 5 < 4
    learn, target = x[kept], y[kept]
    mean, deviation = learn.mean(axis=0), learn.std(axis=0) + 1e-6
    learn = (learn - mean) / deviation
    slope, curve = [0 * w for w in weights], [0 * w for w in weights]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(learn), 256)
        inner = np.maximum(learn[rows] @ weights[0] + weights[1], 0)
        error = (probability(inner @ weights[2] + weights[3]) - target[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (inner > 0)
        gradients = [learn[rows].T @ back + decay * weights[0], back.sum(axis=0), inner.T @ error + decay * weights[2], error.sum(keepdims=True)]
        for i, g in enumerate(gradients):
            slope[i] = 0.9 * slope[i] + 0.1 * g
            curve[i] = 0.999 * curve[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * slope[i] / (1 - 0.9 ** step) / (np.sqrt(curve[i] / (1 - 0.999 ** step)) + 1e-8)
    fitted = Network(mean, deviation, tuple(weights))
    if kept.all():
        return fitted
    output, sign = fitted.output(x[~kept]), 2 * y[~kept] - 1
    choices = np.geomspace(0.5, 20, 60)
    losses = [np.logaddexp(0, -sign * output / t).mean() for t in choices]
    return Network(mean, deviation, tuple(weights), float(choices[int(np.argmin(losses))]))


def is_held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row's label is never learned from: one in ``folds`` by the checksum of its id; a NULL id is not held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                   threshold: float = 0.3, most_labelled: int = 20_000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row: how likely its text has label 1.

    Word vectors come from all texts. The network learns from at most
    ``most_labelled`` labelled texts, picked by a hash of the id. Only the text enters a score. NULL counts as an empty
    text, which is scored like any other. Rows with a NULL label are not learned from; without any label all scores are 0.5.
    """
    vectors = word_vectors(docs, text_col)

    @F.pandas_udf("array<double>")
    def description(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Slots()
        for texts in batches:
            yield pd.Series([described(t, vectors, known) for t in texts])

    text = F.coalesce(docs[text_col], F.lit(""))
    known = labels.select(labels[id_col].alias("label_id"), labels[label_col].cast("double").alias("label"))
    known = known.where(F.col("label").isNotNull() & ~is_held_out(F.col("label_id")))
    known = known.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(most_labelled)
    rows = (docs.select(docs[id_col].alias("doc_id"), text.alias("text")).join(F.broadcast(known), F.col("doc_id") == F.col("label_id"))
            .select("doc_id", "label", description("text").alias("features")))
    rows = cut_lineage(rows).orderBy(F.xxhash64("doc_id"), "doc_id", "label", "features").limit(most_labelled).toPandas()
    network = train_network(np.array(rows["features"].tolist(), float).reshape(-1, FEATURES), rows["label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Slots()
        for texts in batches:
            yield pd.Series(network.probability(np.array([described(t, vectors, known) for t in texts]).reshape(-1, FEATURES)))

    scored = docs.select(docs[id_col].alias("doc_id"), is_held_out(docs[id_col]).alias("held_out"), score(text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
