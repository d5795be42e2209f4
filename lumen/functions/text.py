"""Column expressions for text: splitting, cleaning and tokenizing.

All of these compile to JVM expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of Unicode letters: the token rule shared by the text jobs.
LETTER_RUN = r"\p{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: str | Column, sep: str = ",", drop_trailing_empty: bool = False) -> Column:
    """Split on a literal separator.

    With ``drop_trailing_empty`` the result follows the JVM ``String.split``
    rule: trailing empty fields are removed, an empty input gives one empty
    field, and an input made only of separators gives no field.
    """
    c = _col(c)
    q = re.escape(sep)
    if not drop_trailing_empty:
        return F.split(c, q, -1)
    trimmed = F.regexp_replace(c, f"(?:{q})+$", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, q, -1)))


def field(arr: Column, position: int) -> Column:
    """1-based field of a split array; NULL when the array is shorter."""
    return F.try_element_at(arr, F.lit(position))


def prefix_before(c: str | Column, delim: str = ":") -> Column:
    """Text before the first delimiter, or the whole text when there is none."""
    return F.substring_index(_col(c), delim, 1)


def squash_whitespace(c: str | Column) -> Column:
    """Collapse every whitespace run to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def letter_tokens(c: str | Column, lower: bool = True) -> Column:
    """Runs of Unicode letters, in order, optionally lower-cased."""
    c = _col(c)
    if lower:
        c = F.lower(c)
    return F.regexp_extract_all(c, F.lit(f"({LETTER_RUN})"), 1)


def whitespace_tokens(c: str | Column, lower: bool = True) -> Column:
    """Tokens separated by whitespace runs, with empty tokens removed."""
    c = _col(c)
    if lower:
        c = F.lower(c)
    return F.filter(F.split(c, r"\s+", -1), lambda t: t != "")


def space_tokens(c: str | Column) -> Column:
    """Split on single spaces and drop empty tokens (case kept)."""
    return F.filter(F.split(_col(c), " ", -1), lambda t: t != "")


def clean_social_text(c: str | Column) -> Column:
    """Blank out mentions, links and every non-ASCII-alphanumeric character.

    Mentions are '@' plus ASCII letters and digits; links are 'http' plus
    non-blank characters. Whitespace runs are then collapsed and trimmed.
    """
    blanked = F.regexp_replace(_col(c), r"@[A-Za-z0-9]+|http\S+|[^A-Za-z0-9\s]", " ")
    return squash_whitespace(blanked)


def contains_token(tokens: Column, term: str) -> Column:
    return F.array_contains(tokens, term)


def token_count(tokens: Column, term: str) -> Column:
    return F.size(F.filter(tokens, lambda t: t == term))


def ngram_strings(tokens: Column, n: int = 3) -> Column:
    """Consecutive n-grams of a token array, each joined by single spaces."""
    idx = F.sequence(F.lit(0), F.size(tokens) - n)
    grams = F.transform(idx, lambda i: F.array_join(F.slice(tokens, i + 1, n), " "))
    return F.when(F.size(tokens) >= n, grams).otherwise(F.array().cast("array<string>"))


def code_point_length(c: str | Column) -> Column:
    """Length in Unicode code points (Spark's ``char_length``)."""
    return F.char_length(_col(c))


def pairs_to_map(keys: Column, values: Column) -> Column:
    """A map from parallel key and value arrays; when a key repeats, its last value wins."""
    entries = F.arrays_zip(keys.alias("k"), values.alias("v"))
    last = F.aggregate(entries, F.create_map().cast("map<string,string>"),
                       lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, v: k != e["k"]),
                                                   F.create_map(e["k"].cast("string"), e["v"].cast("string"))))
    return last


def string_basics(c: str | Column) -> dict[str, Column]:
    """Common string expressions on one column: length, case, trimmed, zero-based find of a blank."""
    c = _col(c)
    return {"length": F.char_length(c), "lower": F.lower(c), "upper": F.upper(c), "title": F.initcap(c),
            "trimmed": F.trim(c), "first_blank": F.instr(c, " ") - 1}
