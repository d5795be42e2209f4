"""Column expressions for dates and times (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column, *formats: str) -> Column:
    """First format that parses wins; anything else gives NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, f) for f in formats]) if len(formats) > 1 else F.try_to_date(c, formats[0])


def parse_timestamp(c: str | Column, *formats: str) -> Column:
    c = _col(c)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats]) if len(formats) > 1 else F.try_to_timestamp(c, F.lit(formats[0]))


def weekday_short(c: str | Column) -> Column:
    """English three-letter weekday name (Sun, Mon, ...)."""
    return F.date_format(_col(c), "E")


def weekday_long(c: str | Column) -> Column:
    """English full weekday name (Sunday, Monday, ...)."""
    return F.date_format(_col(c), "EEEE")


def weekday_monday0(c: str | Column) -> Column:
    """Weekday number with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def quarter_label(c: str | Column) -> Column:
    """Calendar quarter as ``yyyyQn``."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))


def round_time(c: str | Column, minutes: int = 60) -> Column:
    """Nearest multiple of ``minutes`` since the epoch; a half rounds up."""
    step = minutes * 60
    secs = F.unix_micros(_col(c)) / F.lit(1_000_000.0)
    return F.timestamp_seconds(F.floor(secs / step + F.lit(0.5)) * step)


def shift_hours(c: str | Column, hours: int) -> Column:
    """Shift a timestamp by a fixed number of hours (a fixed UTC offset)."""
    return _col(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def epoch_millis(c: str | Column) -> Column:
    return F.unix_millis(_col(c))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    return F.datediff(_col(later), _col(earlier))


def to_zone(c: str | Column, zone: str) -> Column:
    """A UTC timestamp shown as wall-clock time in a named zone (daylight saving applied)."""
    return F.from_utc_timestamp(_col(c), zone)


def date_parts(c: str | Column) -> dict[str, Column]:
    """Weekday name, hour, date, year, quarter label and ISO text of a timestamp."""
    c = _col(c)
    return {"weekday": weekday_long(c), "hour": F.hour(c), "date": F.to_date(c), "year": F.year(c),
            "quarter": quarter_label(c), "text": F.date_format(c, "yyyy-MM-dd HH:mm:ss")}
