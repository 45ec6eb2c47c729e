"""Date parsing and UTC calendar helpers that do not depend on the session
time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def parse_iso_date(c: Column | str) -> Column:
    """A date when the text is a valid calendar date written exactly as
    yyyy-MM-dd; null for any other text."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a double."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)
