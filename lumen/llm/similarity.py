"""Groups of documents whose sets of word n-grams are similar (Jaccard), without listing all pairs of a group.

The n-grams have one global order, from rare to frequent, which is cut into
fragments. The overlap of a candidate pair is counted in each fragment on its own
and summed, so no task needs whole sets side by side.

Candidates come from three exact filters. Equal sets are one node. A document
that could be similar to another must share a minimum number of n-grams within
the first part of its set, in any fixed order; most documents do not, and their
sets are never shuffled in full. Of the others, two are compared only if they
share one of their rarest n-grams. Around each such n-gram, first all documents
are compared with the most typical one. That joins nearly every group of copies
in linear time. Then only pairs that are still in different groups are compared,
so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.operators.graph import connected_components
from lumen.session import cut_lineage, discard

WORDS = 5
PERCENT = 80
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: str, words: int = WORDS) -> np.ndarray:
    """The set of hashed n-grams of the lower-cased words, ascending. Fewer words than ``words`` are one n-gram.

    Only A-Z are lower-cased, and only ASCII white space separates words.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.int64)
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found))], np.uint64).view(np.int64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    last = len(h) - words + 1
    s = h[:last].copy()
    for i in range(1, words):
        s = s * MIX + h[i:last + i]
        s ^= s >> np.uint64(29)
    return np.unique(s.view(np.int64))


def least_shared(n: int, percent: int) -> int:
    """The least overlap of a set of ``n`` with any similar set."""
    return -(-n * percent // 100)


def _sketches(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """Per row: set size, digest of the set, and its first hashes.

    If similar sets share o hashes, then the first ``n - o + k`` of each have k
    in common. With k a tenth of o, a chance passage in common is not enough.
    """
    def sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                s = shingle_hashes(text, words)
                n, o = len(s), least_shared(len(s), percent)
                k = o // 10 + 1
                # a similar set may be smaller, and then asks for fewer
                common = least_shared(o, percent) // 10 + 1
                rows.append((n, xxhash.xxh3_128_digest(s.tobytes()), s[:min(n, n - o + k)], min(common, n)))
            yield pd.concat([frame[["doc_id", "text_key"]], pd.DataFrame(rows, columns=["n", "digest", "first", "common"], index=frame.index)], axis=1)

    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    return rows.mapInPandas(sketched, f"doc_id {docs.schema[id_col].dataType.simpleString()}, text_key long, n long, digest binary, first array<long>, common long")


def _frequency(token: str = "token") -> Column:
    return F.count(F.lit(1)).over(Window.partitionBy(token))


def _shared_ngrams(docs: DataFrame, text_col: str, sketches: DataFrame, words: int) -> DataFrame:
    """``node, n, shared``: for each document that may have a partner, its n-grams that others of them hold too, rare ones first."""
    nodes = sketches.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.first("first").alias("first"))
    hits = (nodes.select("node", F.explode("first").alias("token")).withColumn("df", _frequency()).where("df > 1")
            .groupBy("node").agg(F.count(F.lit(1)).alias("hits")))
    keys = cut_lineage(sketches.select(F.col("row").alias("node"), "text_key", "common").join(hits, "node").where("hits >= common").select("node", "text_key"))
    texts = docs.select(F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("text_key"), docs[text_col].alias("text")).groupBy("text_key").agg(F.first("text").alias("text"))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"node": frame["node"], "tokens": [shingle_hashes(t, words) for t in frame["text"]]})

    full = texts.join(keys, "text_key").select("node", "text").mapInPandas(hashed, "node long, tokens array<long>")
    tokens = full.select("node", F.size("tokens").cast("long").alias("n"), F.explode("tokens").alias("token")).withColumn("df", _frequency())
    return cut_lineage(tokens.where("df > 1").groupBy("node").agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("df", "token"))).alias("shared")))


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """Each document's rarest shared n-grams: where they stand in its order, and whether a larger partner would meet them there.

    N-grams of only one document come first in the order and need no row.
    """
    n, own = F.col("n"), F.col("n") - F.size("shared")
    reach = n - F.ceil(n * percent / 100) + 1
    near = n - F.ceil(n * (2 * percent) / (100 + percent)) + 1
    rare = F.slice("shared", F.lit(1), F.greatest(reach - own, F.lit(0)).cast("int"))
    return cut_lineage(sets.select("node", "n", own.alias("own"), near.alias("near"), F.posexplode(rare).alias("i", "at"))
                       .select("node", "n", (F.col("own") / F.col("n")).alias("own_share"), (F.col("own") + F.col("i")).alias("place"),
                               F.col("at.token").alias("token"), (F.col("own") + F.col("i") < F.col("near")).alias("indexed")))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar. A fragment holds the n-grams whose frequencies share their highest bit."""
    def fragment(item: Column) -> Column:
        return F.floor(F.log2(item["df"].cast("double"))).cast("int")
    cut = sets.select("node", "n", "shared", F.explode(F.array_distinct(F.transform("shared", fragment))).alias("fragment"))
    cut = cut.select("node", "n", "fragment", F.transform(F.filter("shared", lambda x: fragment(x) == F.col("fragment")), lambda x: x["token"]).alias("tokens"))
    left = cut.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "fragment", F.col("tokens").alias("tokens_a"))
    right = cut.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "fragment", F.col("tokens").alias("tokens_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("tokens_a", "tokens_b")).alias("part"))
               .groupBy("a", "b", "n_a", "n_b").agg(F.sum("part").alias("both")))
    return cut_lineage(overlap.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def _pairs_with_typical(postings: DataFrame, percent: int) -> DataFrame:
    """For each n-gram, every document with the one that has the smallest share of n-grams to itself."""
    typical = (postings.groupBy("token").agg(F.min(F.struct("own_share", "node", "n")).alias("hub"), F.count(F.lit(1)).alias("size"), F.max("indexed").alias("indexed"))
               .where("size > 1 and indexed").select("token", F.col("hub.node").alias("a"), F.col("hub.n").alias("n_a")))
    close = 100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")
    return postings.join(typical, "token").where((F.col("node") != F.col("a")) & close).select("a", F.col("node").alias("b")).distinct()


def _pairs_between_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that share a rare n-gram and whose places in the order leave room for enough overlap.

    Around each n-gram the largest group is met only by members of the others, so
    a group of copies is never paired with itself.
    """
    labelled = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labelled.groupBy("token", "component").agg(F.count(F.lit(1)).alias("size"))
    largest = (sizes.groupBy("token").agg(F.max(F.struct("size", "component")).alias("top"), F.count(F.lit(1)).alias("n_groups"))
               .where("n_groups > 1").select("token", F.col("top.component").alias("main")))
    met = labelled.join(largest, "token").withColumn("minor", F.col("component") != F.col("main")).drop("main", "own_share")
    a, b = met.where("minor").alias("a"), met.alias("b")
    a_larger = F.struct("a.n", "a.node") > F.struct("b.n", "b.node")
    room = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    total = F.col("a.n") + F.col("b.n")
    return (a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.component") != F.col("b.component"))
                   & (~F.col("b.minor") | (F.col("a.node") < F.col("b.node"))) & F.when(a_larger, F.col("b.indexed")).otherwise(F.col("a.indexed"))
                   & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (room * (100 + percent) >= total * percent))
            .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct())


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per input row: ``doc_id, n_shingles, component_id, kept, text_key``.

    Two documents link when their intersection is at least ``percent`` per cent of
    their union. A component is what links reach, and is named by its smallest id.
    ``kept`` marks that document (one row of it, if rows are repeated). A document
    without words has no n-grams, links with nothing and is kept; NULL counts as
    empty. ``text_key`` is a hash of the text that tells rows with the same id apart.
    """
    sketches = cut_lineage(_sketches(docs, id_col, text_col, words, percent).withColumn("row", F.monotonically_increasing_id()))
    sets = _shared_ngrams(docs, text_col, sketches, words)
    postings = _postings(sets, percent)
    links = _similar(_pairs_with_typical(postings, percent), sets, percent)
    groups = cut_lineage(connected_components(links, "a", "b"))
    late = _similar(_pairs_between_groups(postings, groups, percent), sets, percent)
    if not late.isEmpty():
        groups = cut_lineage(connected_components(links.unionByName(late), "a", "b"))
    discard(sets, postings, links, late)

    first = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    rows = sketches.select("row", "doc_id", "text_key", "n", "digest")
    nodes = rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min(first).alias("best"))
    nodes = nodes.join(groups, "node", "left").select("digest", "best", F.coalesce("component", "node").alias("component"))
    best = nodes.groupBy("component").agg(F.min("best").alias("head"))
    heads = nodes.join(best, "component").select("digest", "head")
    return rows.join(heads, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("head.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n") == 0) | (F.col("row") == F.col("head.row"))).alias("kept"), "text_key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group of similar ones, with the input's own columns. Rows with the same id and text are repeats, of which one stays."""
    kept = similar_groups(docs, id_col, text_col, words, percent).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key"))
    keyed = docs.select(*[docs[c] for c in docs.columns], docs[id_col].alias("_near_id"), F.xxhash64(F.coalesce(docs[text_col], F.lit(""))).alias("_near_key"))
    same = F.col("_near_id").eqNullSafe(F.col("_kept_id")) & (F.col("_near_key") == F.col("_kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["_near_id", "_near_key"]).drop("_near_id", "_near_key")
