"""Time helpers; calendar periods are taken in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = {"month": "month", "week": "week", "day": "day"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: Column | str) -> Column:
    """00:00 on day 1 of the timestamp's month."""
    return F.date_trunc("month", _col(ts))


def day_start(ts: Column | str) -> Column:
    return F.date_trunc("day", _col(ts))


def period_start(ts: Column | str, period: str = "month") -> Column:
    """First instant of the month, ISO week (starting Monday) or day."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}, not {period!r}")
    return F.date_trunc(PERIODS[period], _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Exact seconds from start to end as a double (microseconds kept)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from start to end, rounded down, as a bigint."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def format_timestamp(ts: Column | str) -> Column:
    """ISO text to the second with no zone; the fraction is dropped, not rounded."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss")


def shift_timestamp(ts: Column | str, minutes: int) -> Column:
    """The timestamp moved by a whole number of minutes (may be negative)."""
    return F.timestamp_add("MINUTE", F.lit(int(minutes)), _col(ts))
