"""Time helpers: look-back ranges, hour labels, monitoring buckets and rebasing."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Look-back lengths offered by the usage dashboards, in days.
LOOKBACK_DAYS = (1, 7, 30, 90)


def now_local() -> dt.datetime:
    """The current UTC wall-clock time as a zone-less timestamp."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def in_lookback(log: DataFrame, col: str, as_of: dt.datetime | str | None, days: int) -> Column:
    """Rows of ``log`` in the closed range [as_of - days, as_of] of a zone-less timestamp column.

    ``as_of`` defaults to the latest time in the log, which Spark looks up before the
    scan that the range is pushed to.
    """
    if days not in LOOKBACK_DAYS:
        raise ValueError(f"days must be one of {LOOKBACK_DAYS}, not {days}")
    end = ntz(to_datetime(as_of)) if as_of is not None else log.select(F.max(col)).scalar()
    return (F.col(col) >= end - F.make_dt_interval(F.lit(days))) & (F.col(col) <= end)


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value)).replace(tzinfo=None)


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal; as text, it does not depend on the machine's time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(ts: Column) -> Column:
    """A zone-less timestamp read as UTC, whatever the session's time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(dt.datetime(1970, 1, 1)), ts))


def in_range(col: str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """``lo <= col <= hi`` on a zone-less timestamp column (pushed to Parquet scans)."""
    return (F.col(col) >= ntz(lo)) & (F.col(col) <= ntz(hi))


def hour_label(ts: Column | str) -> Column:
    """The hour of day as ``HH:00``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%02d:00", F.hour(c))


# Granularity text: "<n> UNIT" or "UNIT" with UNIT one of these, or ALL.
_GRAIN = re.compile(r"^\s*(?:(\d+)\s+)?(DAY|WEEK|MONTH|QUARTER|YEAR)S?\s*$", re.IGNORECASE)
_EPOCH = dt.date(1970, 1, 1)
# Weekly buckets start on Mondays; 1970-01-05 is the first Monday after the epoch.
_FIRST_MONDAY = dt.date(1970, 1, 5)


def parse_granularity(grain: str | None) -> tuple[str, int]:
    """``(unit, n)`` for a granularity text; NULL means one day."""
    if grain is None:
        return "DAY", 1
    if grain.strip().upper() == "ALL":
        return "ALL", 0
    m = _GRAIN.match(grain)
    if not m:
        raise ValueError(f"unknown granularity {grain!r}")
    n = int(m.group(1) or 1)
    if n <= 0:
        raise ValueError("granularity count must be positive")
    return m.group(2).upper(), n


def bucket_start(ts: Column, grain: str | None, all_start: Column | None = None) -> Column:
    """Start of the bucket holding ``ts`` (a UTC timestamp), counted from the epoch.

    Buckets of n days count from 1970-01-01, of n weeks from Monday 1970-01-05, of n
    months (quarters, years) from January 1970. ALL is one bucket at ``all_start``.
    """
    unit, n = parse_granularity(grain)
    if unit == "ALL":
        return all_start.cast("timestamp")
    day = F.to_date(ts)
    if unit in ("DAY", "WEEK"):
        origin = _EPOCH if unit == "DAY" else _FIRST_MONDAY
        span = n * (1 if unit == "DAY" else 7)
        offset = F.datediff(day, F.lit(origin))
        start = F.date_add(F.lit(origin), (F.floor(offset / span) * span).cast("int"))
    else:
        months = n * {"MONTH": 1, "QUARTER": 3, "YEAR": 12}[unit]
        index = (F.year(day) - 1970) * 12 + F.month(day) - 1
        first = F.floor(index / months) * months
        start = F.make_date((F.floor(first / 12) + 1970).cast("int"),
                            (F.pmod(first, F.lit(12)) + 1).cast("int"), F.lit(1))
    return F.timestamp_seconds(F.unix_date(start).cast("long") * 86_400)
