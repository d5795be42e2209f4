"""Column expressions for numbers: tolerant parsing and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_double(c: str | Column) -> Column:
    """Text to double; empty, 'NA' or anything unparseable gives NULL.

    Spark's string-to-double cast also accepts 'NaN' and 'Infinity'; those are
    kept as numbers, matching the JVM's own parser.
    """
    return F.trim(_col(c)).try_cast("double")


def to_long(c: str | Column) -> Column:
    return F.trim(_col(c)).try_cast("bigint")


def to_int(c: str | Column) -> Column:
    return F.trim(_col(c)).try_cast("int")


def is_whole_number(c: str | Column) -> Column:
    """True when the text is one or more ASCII digits only."""
    return _col(c).rlike(r"^[0-9]+$")


def rating_of_five(c: str | Column) -> Column:
    """The whole number before ' of 5' (e.g. '4 of 5 bubbles' gives 4)."""
    return F.regexp_extract(_col(c), r"^\s*([0-9]+) of 5", 1).try_cast("int")


def parse_number(c: str | Column) -> Column:
    """A number from text with currency signs or thousands separators ('$1,234.50')."""
    digits = F.regexp_replace(_col(c), r"[^0-9.\-]", "")
    return F.nullif(digits, F.lit("")).try_cast("double")


def number_in(c: str | Column, pattern: str, type_: str = "double") -> Column:
    """The number that stands at ``{}`` in a pattern ('#{}' finds 3 in '#3 of 40'), without thousands commas; NULL without a match."""
    found = F.regexp_extract(_col(c), pattern.replace("{}", r"([0-9][0-9,]*(?:\.[0-9]+)?)"), 1)
    return F.replace(found, F.lit(","), F.lit("")).try_cast(type_)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Division that gives NULL for a zero divisor instead of failing."""
    return F.try_divide(_col(a), _col(b))


def sigmoid(c: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))
