"""Token sequences written in the order in which training reads them.

Every sequence has a number, and a keyed Feistel permutation turns the number
into the sequence's slot in the training order. Values outside the range walk
on along their cycle until they fall inside, so all slots are filled exactly
once without any table of the permutation. Sequences are then range-partitioned
by slot into shards of fixed-width records: the record of any slot lies at a
known byte, and a reader that stopped can go on from there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumen.llm.tokens import RankEncoder, read_vocabulary, slices
from lumen.session import cut_lineage, short_lived_shuffles

ROUNDS = 4
#: Records are separated by one byte, which belongs to the stride.
SEPARATOR = "\n"


def _mixed(x: np.ndarray, key: int) -> np.ndarray:
    x = x + np.uint64(key & (2**64 - 1))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot from 0 to ``n - 1`` of each number from 0 to ``n - 1``; another key gives another order."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    slots, outside = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while outside.any():
        left, right = slots[outside] >> bits, slots[outside] & mask
        for i in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, key + (i + 1) * 0x9E3779B97F4A7C15) & mask)
        slots[outside] = (left << bits) | right
        outside = slots >= n
    return slots.astype(np.int64)


def token_sequences(docs: DataFrame, text_col: str = "text", length: int = 1024, end_id: int = 50256, folder: str | None = None,
                    ranks: str = "byte_bpe_50k.tiktoken", vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """The documents' ids in one stream per input partition, cut every ``length`` ids: ``packed, n_tokens, ids_crc32``.

    ``end_id`` follows each document and fills up a partition's last sequence.
    Ids take two bytes, little-endian, and are compressed in ``packed`` for the
    way to their shard. ``n_tokens`` does not count the filling. ``ranks`` and
    ``vocabulary`` hold the same ids for two libraries, see ``RankEncoder``.
    """
    files, width = (read_vocabulary(ranks, folder), read_vocabulary(vocabulary, folder)), 2 * length
    end = np.array([end_id], "<u2").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, packer, rest = RankEncoder(*files), zstandard.ZstdCompressor(5, write_content_size=True), b""

        def rows(stream: bytes) -> pd.DataFrame:
            records = [stream[i:i + width] for i in range(0, len(stream), width)]
            filled = [r + end * ((width - len(r)) // 2) for r in records]
            return pd.DataFrame({"packed": [packer.compress(r) for r in filled], "n_tokens": [len(r) // 2 for r in records],
                                 "ids_crc32": [zlib.crc32(r) for r in filled]})

        for frame in frames:
            for part in slices(frame["text"].tolist()):
                stream = rest + b"".join(coder.encode(text).astype("<u2").tobytes() + end for text in part)
                whole = len(stream) // width * width
                rest = stream[whole:]
                if whole:
                    yield rows(stream[:whole])
        if rest:
            yield rows(rest)

    if end_id >= 1 << 16 or RankEncoder(*files).encoding.max_token_value >= 1 << 16:
        raise ValueError("the vocabulary does not fit two bytes an id")
    return docs.select(F.coalesce(docs[text_col], F.lit("")).alias("text")).mapInPandas(cut, "packed binary, n_tokens long, ids_crc32 long")


def write_in_order(sequences: DataFrame, path: str, length: int = 1024, key: int = 1, shard_rows: int = 16_384, passes: int = 3) -> DataFrame:
    """Write the shards below ``path``, a new folder, and return the index: ``slot, shard, byte_offset, n_tokens, ids_crc32``.

    Shard k holds the slots from ``k * shard_rows`` on in one file below
    ``shard=k``. An empty table writes no shard. The shards are written in
    ``passes`` parts, each of which shuffles only its own sequences: more parts
    need less disk at a time, but read the stored sequences more often.
    """
    stored = cut_lineage(sequences.withColumn("row", F.monotonically_increasing_id()))
    # such a row id holds the partition above bit 33 and counts the partition's rows below
    part = F.shiftright("row", 33)
    counts = stored.groupBy(part.alias("part")).count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    n = stored.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, key))

    # one short row per written partition, so the sequences themselves stay where they are
    placed = (stored.withColumn("part", part).join(F.broadcast(starts), "part")
              .withColumn("slot", slot(F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)))
              .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")))

    def inflated(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor().decompress
        for frame in frames:
            yield pd.DataFrame({"ids": frame["packed"].map(unpack), "shard": frame["shard"]})

    n_shards = -(-n // shard_rows)
    step = max(1, -(-n_shards // passes))
    with short_lived_shuffles(stored.sparkSession):
        for first in range(0, n_shards, step):
            (placed.where(F.col("shard").between(first, first + step - 1)).select("packed", "shard", "slot")
             .repartitionByRange(min(step, n_shards - first), "shard").sortWithinPartitions("shard", "slot")
             .mapInPandas(inflated, "ids binary, shard int").select(F.col("ids").cast("string").alias("value"), "shard")
             .write.partitionBy("shard").option("lineSep", SEPARATOR).mode("append" if first else "errorifexists").text(path))
    stride = 2 * length + len(SEPARATOR)
    return placed.select("slot", "shard", (F.col("slot") % shard_rows * stride).alias("byte_offset"), "n_tokens", "ids_crc32")


def read_in_order(spark: SparkSession, path: str, length: int = 1024, first_slot: int = 0, shard_rows: int = 16_384) -> DataFrame:
    """``slot, ids`` from ``first_slot`` on; earlier shards are not opened."""
    stride = 2 * length + len(SEPARATOR)

    def records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content, shard in zip(frame["content"], frame["shard"]):
                skip = max(0, first_slot - shard * shard_rows)
                rows = range(skip, len(content) // stride)
                yield pd.DataFrame({"slot": [shard * shard_rows + i for i in rows], "ids": [content[i * stride:i * stride + 2 * length] for i in rows]})

    files = spark.read.format("binaryFile").load(path).where(F.col("shard") >= first_slot // shard_rows)
    return files.select("content", "shard").mapInPandas(records, "slot long, ids binary")
