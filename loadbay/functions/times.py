"""Helpers for timestamps, UTC date parts and local times. All are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
)
_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def utc(
    year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0
) -> datetime:
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else utc(1970, 1, 1) + timedelta(microseconds=micros)


def to_micros(instant: datetime) -> int:
    return (instant - utc(1970, 1, 1)) // timedelta(microseconds=1)


def iso_instant(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm:ss` followed by `Z` or an offset as a timestamp. Return null for any other input."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def to_epoch(instant: Column, fractional: bool = False) -> Column:
    """Convert a timestamp to epoch seconds, rounded down or, if `fractional` is set, as an exact decimal."""
    if fractional:
        return (F.unix_micros(instant).cast("decimal(19,0)") / 1_000_000).cast(
            "decimal(18,6)"
        )
    return F.unix_seconds(instant)


def add_seconds(instant: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * 1_000_000)


def utc_date(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(to_epoch(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")


def month_end(date_col: Column, months_back: int = 0) -> Column:
    """Return the last day of the month `months_back` months before `date_col`."""
    return F.last_day(F.add_months(date_col, -months_back))


def parse_local_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` local time, labelled as UTC until `to_utc` converts it. Return null if invalid."""
    return F.when(
        text.rlike(_LOCAL_TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def to_utc(local_ts: Column, zone: str = "UTC") -> Column:
    """Convert a local time to UTC. Nonexistent and ambiguous times use the offset from before the transition."""
    return F.to_utc_timestamp(local_ts, zone)


def classify_local_time(local_ts: Column, zone: str) -> Column:
    """Classify a local time in `zone` as unambiguous ('plain'), nonexistent ('skipped') or ambiguous ('doubled')."""
    utc_ts = to_utc(local_ts, zone)
    next_day = add_seconds(utc_ts, SECONDS_PER_DAY)
    next_day_offset = to_epoch(F.from_utc_timestamp(next_day, zone)) - to_epoch(
        next_day
    )
    alternate_utc_ts = add_seconds(local_ts, -next_day_offset)
    return (
        F.when(local_ts.isNull(), "unreadable")
        .when(F.from_utc_timestamp(utc_ts, zone) != local_ts, "skipped")
        .when(
            (alternate_utc_ts > utc_ts)
            & (F.from_utc_timestamp(alternate_utc_ts, zone) == local_ts),
            "doubled",
        )
        .otherwise("plain")
    )
