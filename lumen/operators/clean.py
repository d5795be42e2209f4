"""Projection, filtering and cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumen.functions.text import split_fields


def select_columns(df: DataFrame, names: Sequence[str] | None = None, like: str | None = None,
                   positions: Sequence[int] | None = None, drop: Sequence[str] | None = None) -> DataFrame:
    """Keep columns by name, by substring or by 0-based position; or drop some."""
    cols = list(df.columns)
    keep = list(names) if names else cols
    if like:
        keep = [c for c in keep if like in c]
    if positions is not None:
        keep = [cols[i] for i in positions]
    if drop:
        keep = [c for c in keep if c not in set(drop)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def rename_columns(df: DataFrame, mapping_or_fn) -> DataFrame:
    if callable(mapping_or_fn):
        mapping = {c: mapping_or_fn(c) for c in df.columns}
    else:
        mapping = dict(mapping_or_fn)
    return df.withColumnsRenamed(mapping)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert column types; a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def filter_in(df: DataFrame, col: str, values: Sequence, negate: bool = False) -> DataFrame:
    """List membership. The negated form keeps NULLs, as a 'not in list' test on data frames does."""
    member = F.col(col).isin(list(values))
    if negate:
        return df.where(F.col(col).isNull() | ~member)
    return df.where(member)


def filter_text(df: DataFrame, col: str, pattern: str, how: str = "contains") -> DataFrame:
    """Substring, prefix, regex search, full match or whole-token match."""
    c = F.col(col)
    cond = {
        "contains": lambda: c.contains(pattern),
        "startswith": lambda: c.startswith(pattern),
        "search": lambda: c.rlike(pattern),
        "fullmatch": lambda: c.rlike(f"^(?:{pattern})$"),
        "token": lambda: F.array_contains(F.split(c, r"\s+"), pattern),
    }[how]()
    return df.where(cond)


def in_date_range(c: Column, first=None, last=None) -> Column:
    """Whether a date lies between two days, both included; either may be open. NULL for a missing date."""
    return (c >= F.coalesce(F.lit(first).cast("date"), c)) & (c <= F.coalesce(F.lit(last).cast("date"), c))


def filter_by_slots(df: DataFrame, slots: Mapping[str, str | None]) -> DataFrame:
    """AND of one regular-expression search per slot; slots with a NULL pattern are ignored.

    A NULL cell fails its slot. Values are compared as text.
    """
    cond = F.lit(True)
    for col, pattern in slots.items():
        if pattern is None:
            continue
        cond = cond & F.coalesce(F.col(col).cast("string").rlike(pattern), F.lit(False))
    return df.where(cond)


def drop_header_lines(df: DataFrame, col: str, header: str) -> DataFrame:
    """Remove every line equal to the header, wherever it appears."""
    return df.where(F.col(col) != F.lit(header))


def parse_ragged_lines(df: DataFrame, col: str, sep: str, names: Sequence[str],
                       min_fields: int | None = None, exact_fields: int | None = None,
                       trim: bool = False, drop_trailing_empty: bool = False,
                       keep: Sequence[str] = ()) -> DataFrame:
    """Split delimited lines into named text columns by position.

    Lines with fewer than ``min_fields`` (or not exactly ``exact_fields``)
    fields are dropped. Fields missing from a short line are NULL.
    """
    parts = split_fields(col, sep, drop_trailing_empty)
    staged = df.select(*keep, parts.alias("_f"))
    if min_fields is not None:
        staged = staged.where(F.size("_f") >= min_fields)
    if exact_fields is not None:
        staged = staged.where(F.size("_f") == exact_fields)
    out = []
    for i, name in enumerate(names):
        v = F.try_element_at(F.col("_f"), F.lit(i + 1))
        out.append((F.trim(v) if trim else v).alias(name))
    return staged.select(*keep, *out)


def repair_lines(df: DataFrame, col: str, junk_marker: str = "FG%", fill: str = "0",
                 out: str = "fields") -> DataFrame:
    """Clean wrapped CSV lines such as ``(a,b,,c*)`` into a field array.

    Lines without a comma or containing ``junk_marker`` (repeated headers)
    are dropped; every '*' is deleted, the first and last characters are
    removed, the rest is split on commas and each empty field becomes ``fill``.
    """
    c = F.col(col)
    kept = df.where(c.contains(",") & ~c.contains(junk_marker))
    no_star = F.regexp_replace(c, r"\*", "")
    inner = F.substring(no_star, F.lit(2), F.char_length(no_star) - 2)
    parts = F.transform(F.split(inner, ",", -1), lambda x: F.when(x == "", F.lit(fill)).otherwise(x))
    return kept.withColumn(out, parts)


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None,
                    order_by: Sequence[Column] | None = None) -> DataFrame:
    """Distinct rows, or the first row per key under an explicit order."""
    if order_by is None:
        return df.dropDuplicates(list(subset) if subset else None)
    from pyspark.sql import Window
    w = Window.partitionBy(*subset).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Every occurrence of a repeated row after its first (NULLs compare equal).

    Rows are counted with a partial aggregate, so a row repeated a million
    times is a single counter on the shuffle, never a million-row group; the
    extra copies are then regenerated with ``explode``.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return (counted.select(*cols, F.explode(F.sequence(F.lit(2), F.col("_n"))).alias("_k"))
            .drop("_k"))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None, how: str = "any") -> DataFrame:
    return df.dropna(how=how, subset=list(subset) if subset else None)


def fill_nulls(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    return df.fillna(value, subset=list(subset) if subset else None)


def rows_with_nulls(df: DataFrame, cols: Sequence[str] | None = None, list_col: str = "missing") -> DataFrame:
    """Rows with at least one NULL, plus the names of the NULL columns in table order."""
    cols = list(cols or df.columns)
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return df.withColumn(list_col, names).where(F.size(list_col) > 0)


def replace_sentinels(df: DataFrame, col: str, sentinel, out: str | None = None) -> DataFrame:
    """Turn a sentinel code (e.g. 1990-01-01 for 'no date') into NULL."""
    return df.withColumn(out or col, F.nullif(F.col(col), F.lit(sentinel)))


def map_values(df: DataFrame, col: str, mapping: Mapping, default=None, lower: bool = False,
               out: str | None = None) -> DataFrame:
    """Dictionary recode; an unmatched value gives the default (or NULL)."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    key = F.lower(F.col(col)) if lower else F.col(col)
    val = F.try_element_at(m, key)
    if default is not None:
        val = F.coalesce(val, F.lit(default))
    return df.withColumn(out or col, val)


def bin_labels(c: Column, edges: Sequence[float], labels: Sequence[str], right: bool = True) -> Column:
    """Label of the bin holding ``c``: ``(a, b]`` when ``right`` else ``[a, b)``; NULL outside."""
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi) if right else (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def threshold_label(c: Column, threshold: float = 15) -> Column:
    """1 when strictly above the threshold, else 0 (NULL stays NULL)."""
    return (c > F.lit(threshold)).cast("int")


def status_as_of(end: Column, as_of) -> Column:
    """'Active' when the end date is on or after ``as_of``, 'Completed' before it, NULL for NULL."""
    d = F.lit(as_of).cast("date")
    return F.when(end >= d, F.lit("Active")).when(end < d, F.lit("Completed"))
