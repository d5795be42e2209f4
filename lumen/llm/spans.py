"""Positions of pattern matches in a text, as column expressions.

Spark's functions return the matches of a pattern but not where they lie.
Splitting the text by the same pattern gives the gaps between the matches, and
running totals of both lengths give each match's position. Everything stays in
the JVM, and texts without a match cost one scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sorting compares the fields in this order.
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string,score:double>>"


@dataclass(frozen=True)
class Rule:
    """A kind of span: a Java pattern, a literal that every match contains, and a test of the match.

    ``score`` is the confidence in a match that passes. ``context`` words just
    before it add to the score, and matches below the caller's threshold go.
    """
    kind: str
    pattern: str
    hint: str = ""
    test: Callable[[Column], Column] | None = None
    version: int = 1
    score: float = 1.0
    context: str = ""


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, x: a + x)


def running_totals(numbers: Column) -> Column:
    """Inclusive running totals of an int array.

    The array is cut into about sqrt(n) blocks, so a text with n matches takes
    n * sqrt(n) steps and not n * n.
    """
    def blocks(a: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(a).cast("double"))).cast("int")
        return let(width, lambda w: let(
            F.transform(F.sequence(F.lit(0), F.floor((F.size(a) - 1) / w).cast("int")), lambda b: total(F.slice(a, b * w + 1, w))),
            lambda sums: let(
                F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))),
                lambda before: F.transform(a, lambda _, i: before[F.floor(i / w).cast("int")]
                                           + total(F.slice(a, F.floor(i / w).cast("int") * w + 1, i % w + 1))))))
    return let(numbers, blocks)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _located(text: Column, matches: Column, rule: Rule, rank: int, min_score: float) -> Column:
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), F.concat(F.array(F.lit(0)), F.transform(matches, F.length)),
                       lambda gap, before: F.coalesce(gap, F.lit(0)) + before)

    def span(value: Column, start: Column) -> Column:
        score = F.lit(rule.score)
        if rule.context:
            near = F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40)))
            score = score + F.when(near.rlike(rule.context), 0.4).otherwise(0.0)
        return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), (start + F.length(value)).cast("int").alias("end"),
                        F.lit(rule.kind).alias("kind"), value.alias("value"), score.cast("double").alias("score"))

    found = let(running_totals(steps), lambda starts: F.transform(matches, lambda value, i: span(value, starts[i])))
    if rule.test is not None:
        found = F.filter(found, lambda s: rule.test(s["value"]))
    return F.filter(found, lambda s: s["score"] >= min_score) if rule.context else found


def add_spans(df: DataFrame, text_col: str, rules: list[Rule], out: str, min_score: float = 0.5,
              wanted: Callable[[Rule], Column] | None = None) -> DataFrame:
    """Add ``out``: all spans of the rules in ``text_col``, by start and then in the order of the rules.

    Matches of one rule never overlap; those of different rules may. ``wanted``
    can switch a rule off row by row. The text must not be NULL.
    """
    text = F.col(text_col)
    names = [f"_{out}_{i}" for i in range(len(rules))]
    nothing = F.array().cast("array<string>")
    for name, rule in zip(names, rules):
        asked = F.lit(True) if wanted is None else wanted(rule)
        asked = asked & text.contains(rule.hint) if rule.hint else asked
        df = df.withColumn(name, F.when(asked, F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))).otherwise(nothing))
    parts = [F.when(F.size(name) > 0, _located(text, F.col(name), rule, i, min_score)).otherwise(F.array().cast(SPAN))
             for i, (name, rule) in enumerate(zip(names, rules))]
    return df.withColumn(out, F.array_sort(F.concat(*parts))).drop(*names)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined; positions count code points and the end is exclusive."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans merge into the first."""
    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] >= done["at"], F.struct(F.concat(done["text"], gap, F.lit("["), s["kind"], F.lit("]")).alias("text"), s["end"].alias("at"))) \
            .otherwise(F.struct(done["text"].alias("text"), F.greatest(done["at"], s["end"]).alias("at")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))))
