"""Packing of documents into as few fixed-length token sequences as possible.

Pieces of equal length are interchangeable, so the whole problem is a count per
length: at most ``capacity`` numbers, whatever the size of the corpus. The plan
is made from those counts by bin completion. Each step takes the largest length
left, enumerates the undominated ways to fill the rest of its sequence, and
applies the chosen filling as often as the counts allow. Branches whose waste
shows that they cannot beat the best plan so far are cut; the first such plan
is best fit. Spark then numbers the pieces of each length and looks up
each number's place in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumen.llm.tokens import ENCODED_CHARS, codec, read_vocabulary, slices
from lumen.session import cut_lineage

Filling = list[tuple[int, int]]  # (length, how many), largest first
Plan = list[tuple[int, Filling]]  # (how many sequences, the filling of each)
#: Pieces of one length that are numbered together.
GROUP_ROWS = 2_000


def least_bins(counts: dict[int, int], capacity: int) -> int:
    """A lower bound on the number of sequences.

    For every k, pieces longer than ``capacity - k`` share with nothing of length
    k or more, and those above half stand apart from each other. The pieces from k
    up to half can only use the room beside them.
    """
    number, tokens = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        number[length], tokens[length] = n, n * length
    n_upto, t_upto = np.cumsum(number), np.cumsum(tokens)
    half, best = capacity // 2, -(-int(t_upto[-1]) // capacity)
    for k in range(1, half + 1):
        large = n_upto[capacity] - n_upto[half]
        room = (n_upto[capacity - k] - n_upto[half]) * capacity - (t_upto[capacity - k] - t_upto[half])
        small = t_upto[half] - t_upto[k - 1]
        best = max(best, int(large + max(0, -(-(small - room) // capacity))))
    return best


def fillings(counts: dict[int, int], room: int, keep: int = 3, steps: int = 2_000) -> list[Filling]:
    """The undominated ways to fill ``room``, least waste first, then with the larger pieces; ``keep`` at most.

    A single piece that fits exactly dominates every other filling. Otherwise the
    search goes from large pieces to small, through ``steps`` branches at most.
    """
    if counts.get(room):
        return [[(room, 1)]]
    sizes = sorted((s for s, n in counts.items() if n and s <= room), reverse=True)
    suffix_least = sizes[-1] if sizes else 0
    found: list[tuple[int, Filling]] = []
    stack: list[tuple[int, int, Filling]] = [(0, room, [])]
    while stack and steps:
        steps -= 1
        i, left, used = stack.pop()
        while i < len(sizes) and sizes[i] > left:
            i += 1
        if i == len(sizes) or left < suffix_least:
            if found and is_dominated(used, left, counts):
                continue
            found.append((left, used))
            found.sort(key=lambda x: x[0])
            del found[keep:]
            if found[-1][0] == 0 and (len(found) == keep or left == 0):
                break
            continue
        size = sizes[i]
        stack.append((i + 1, left, used))
        most = min(counts[size], left // size)
        stack.extend((i + 1, left - n * size, [*used, (size, n)]) for n in range(1, most + 1))
    return [used for _, used in found] or [[]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Each piece, from large to small, goes where it leaves the least room. Sequences with equal contents are one step."""
    rooms: dict[int, Plan] = {}
    for size in sorted(counts, reverse=True):
        n = counts[size]
        while n:
            # a piece that was placed leaves less room, so the next one follows it until nothing fits
            room = min((r for r in rooms if r >= size), default=None)
            times, filling = rooms[room].pop() if room else (n, [])
            if room and not rooms[room]:
                del rooms[room]
            room = room or capacity
            each = min(room // size, n)
            here = min(times, n // each)
            n -= here * each
            rooms.setdefault(room - each * size, []).append((here, [*filling, (size, each)]))
            if filling and times > here:
                rooms.setdefault(room, []).append((times - here, filling))
    return [step for plans in rooms.values() for step in plans]


def is_dominated(filling: Filling, left: int, counts: dict[int, int]) -> bool:
    """Whether a larger piece could stand for one piece or for two of the filling. That never costs a sequence."""
    sizes, used = [s for s, n in filling for _ in range(min(n, 2))], dict(filling)
    ends = [(s, s + 1) for s in sizes] + [(a + b, a + b) for i, a in enumerate(sizes) for b in sizes[i + 1:]]
    return any(counts.get(s, 0) > used.get(s, 0) for sum_, first in ends for s in range(first, sum_ + left + 1))


def plan_bins(counts: dict[int, int], capacity: int, effort: int = 1_000) -> Plan:
    """A plan that places every piece, with as few sequences as the search finds and never more than best fit.

    ``effort`` bounds the number of search steps, never the pieces: the search ends
    early when a plan reaches the lower bound, and otherwise returns its best plan.
    """
    goal, total = least_bins(counts, capacity), sum(s * n for s, n in counts.items())
    best = best_fit(counts, capacity)
    best_bins = sum(times for times, _ in best)
    # each level: the counts before it, tokens left, sequences so far, fillings still to try
    left = {s: n for s, n in counts.items() if n}
    plan: Plan = []
    levels: list[tuple[dict[int, int], int, int, list[Filling]]] = []
    tokens, bins = total, 0
    while True:
        dead = bins + -(-tokens // capacity) >= best_bins
        if not left and not dead:
            best, best_bins = list(plan), bins
        if best_bins <= goal or effort <= 0:
            return best
        if left and not dead:
            effort -= 1
            largest = max(left)
            others = dict(left)
            others[largest] -= 1
            levels.append((left, tokens, bins, fillings(others, capacity - largest)))
        while levels and not levels[-1][3]:
            levels.pop()
            del plan[len(levels):]
        if not levels:
            return best
        before, tokens, bins, ways = levels[-1]
        del plan[len(levels) - 1:]
        way = ways.pop(0)
        largest = max(before)
        filling = [(largest, way[0][1] + 1), *way[1:]] if way and way[0][0] == largest else [(largest, 1), *way]
        times = min(before[s] // n for s, n in filling)
        left = dict(before)
        for s, n in filling:
            left[s] -= times * n
            if not left[s]:
                del left[s]
        tokens, bins = tokens - times * sum(s * n for s, n in filling), bins + times
        plan.append((times, filling))


def places(plan: Plan) -> pd.DataFrame:
    """For each length, which of its numbered pieces go where: one row per length and step of the plan."""
    rows, taken, first = [], {}, 0
    for times, filling in plan:
        offset = 0
        for size, n in filling:
            rows.append((size, taken.get(size, 0), n, first, offset))
            taken[size] = taken.get(size, 0) + times * n
            offset += size * n
        first += times
    return pd.DataFrame(rows, columns=["length", "from_number", "per_sequence", "first_sequence", "offset"]).sort_values(
        ["length", "from_number"], ignore_index=True)


def token_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, end_id: int, folder: str | None, vocabulary: str) -> DataFrame:
    """Each document's ids and ``end_id``, cut only where longer than ``capacity``; the first piece takes the remainder."""
    data, end = read_vocabulary(vocabulary, folder), np.array([end_id], "<u4").tobytes()

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = codec(data)
        for frame in frames:
            rows, names = [], iter(frame["doc_id"])
            for part in slices(frame["text"].tolist(), ENCODED_CHARS):
                for ids in coder.encode(part):
                    ids, name = ids + end, next(names)
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    rows += [(name, i, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": frame["doc_id"].dtype})

    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def place_pieces(pieces: DataFrame, capacity: int = 1024, effort: int = 1_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``pieces`` must be a stored table, so that every read gives the same rows.
    Sequences have no gaps. A length that a third of all pieces share is numbered
    in groups of about ``GROUP_ROWS``.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    table = places(plan_bins(counts, capacity, effort))
    n_groups = spark.createDataFrame([(k, -(-n // GROUP_ROWS)) for k, n in counts.items()], "length long, n_groups long")

    columns = pieces.columns
    grouped = pieces.join(F.broadcast(n_groups), "length").withColumn("_group", F.pmod(F.xxhash64(*columns), "n_groups")).drop("n_groups")
    sizes = grouped.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    numbered = (grouped.withColumn("_number", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*columns)) - 1)
                .join(starts, ["length", "_group"]).withColumn("_number", F.col("_before") + F.col("_number")))

    lengths, firsts = table["length"].to_numpy(), table["from_number"].to_numpy()
    length_at = np.searchsorted(lengths, np.arange(capacity + 2))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(), number.to_numpy()
        row = np.empty(len(size), np.int64)
        for s in np.unique(size):
            a, b = length_at[s], length_at[s + 1]
            here = size == s
            row[here] = a + np.searchsorted(firsts[a:b], n[here], "right") - 1
        step = table.iloc[row]
        sequence, slot = np.divmod(n - step["from_number"].to_numpy(), step["per_sequence"].to_numpy())
        return pd.DataFrame({"sequence_id": step["first_sequence"].to_numpy() + sequence, "offset": step["offset"].to_numpy() + slot * size})

    return numbered.withColumn("_place", place("length", "_number")).select(*columns, "_place.*")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 2,
                   folder: str | None = None, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    NULL counts as an empty text, which still has its end token. Repeated rows
    are packed once each. An empty table gives an empty result.
    """
    pieces = cut_lineage(token_pieces(docs, id_col, text_col, capacity, end_id, folder, vocabulary))
    return place_pieces(pieces, capacity)
