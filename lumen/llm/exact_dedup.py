"""Exact de-duplication with a separate path for texts that occur very often.

Digests of the texts are written once. A Misra-Gries summary over them
(``freqItems``) names every digest that can hold more than ``support`` of the
rows: at most ``1 / support`` candidates, whatever the size of the corpus. The
candidates are counted exactly, and the winning row of each confirmed one is
broadcast, so that rows of hot texts are settled where they lie. Only the
remaining digests, whose groups are small by construction, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lumen.session import cut_lineage

#: White space that does not count when two texts are compared.
BLANKS = " \t\n\x0b\f\r"
KEYS = ["_text_id", "_text_digest", "_text_points"]
WINNER = ["_winner_id", "_winner_digest", "_winner_points", "_winner_group"]


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space; NULL counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), BLANKS, "").cast("binary"), 256)


def _keys(docs: DataFrame, id_col: str, text_col: str) -> list[Column]:
    return [docs[id_col].alias(KEYS[0]), text_digest(docs[text_col]).alias(KEYS[1]),
            F.coalesce(F.length(docs[text_col]), F.lit(0)).cast("long").alias(KEYS[2])]


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     support: float = 0.001) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, n_points``.

    Of equal texts the row with the most code points stays, then the one with
    the smallest id; a NULL id comes last. If a whole row is repeated, exactly
    one of the repeats is kept. NULL texts are equal to empty ones. An empty
    table gives an empty result.
    """
    slim = cut_lineage(docs.select(*_keys(docs, id_col, text_col)).toDF("doc_id", "text_sha256", "n_points")
                       .withColumn("row", F.monotonically_increasing_id()))
    rank = F.struct((-F.col("n_points")).alias("less"), F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    n_rows = slim.count()
    candidates = slim.freqItems(["text_sha256"], support).first()[0] or []
    hot = (slim.where(F.col("text_sha256").isin(candidates)).groupBy("text_sha256")
           .agg(F.min(rank).alias("best"), F.count(F.lit(1)).alias("group_size"))
           .where(F.col("group_size") > support * n_rows))
    hot_digests = [r[0] for r in hot.select("text_sha256").collect()]

    is_hot = F.col("text_sha256").isin(hot_digests)
    settled = slim.where(is_hot).join(F.broadcast(hot), "text_sha256")
    group = Window.partitionBy("text_sha256")
    shuffled = (slim.where(~is_hot).withColumn("best", F.min(rank).over(group))
                .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return settled.unionByName(shuffled).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256", "n_points")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          support: float = 0.001) -> DataFrame:
    """The rows of ``docs`` that stay, with the input's own columns.

    Rows with the same id, text and length are repeats; one of them stays. The
    other copies of very frequent texts go before any text is shuffled.
    """
    groups = duplicate_groups(docs, id_col, text_col, support).where("kept")
    winners = cut_lineage(groups.select("doc_id", "text_sha256", "n_points", "group_size").toDF(*WINNER))
    n_rows = winners.agg(F.sum(WINNER[3])).first()[0] or 0
    # fewer than 1 / support rows
    hot = winners.where(F.col(WINNER[3]) > support * n_rows).select(*[F.col(c).alias(f"{c}_hot") for c in WINNER[:3]])
    keyed = docs.select(*[docs[c] for c in docs.columns], *_keys(docs, id_col, text_col))

    def same(side: DataFrame) -> Column:
        key, digest, points = (side[c] for c in side.columns[:3])
        return F.col(KEYS[0]).eqNullSafe(key) & (F.col(KEYS[1]) == digest) & (F.col(KEYS[2]) == points)

    rest = keyed.join(F.broadcast(hot), F.col(KEYS[1]) == hot[hot.columns[1]], "left").where(hot[hot.columns[1]].isNull() | same(hot)).drop(*hot.columns)
    return rest.join(winners, same(winners), "left_semi").dropDuplicates(KEYS).drop(*KEYS)
