"""UTC date and time helpers that use epoch values to be independent of the session time zone."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def day_start_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return epoch_day(day) * SECONDS_PER_DAY


def _is_valid_epoch(epoch: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999 after rounding."""
    start = day_start_epoch(date.min)
    end = day_start_epoch(date.max) + SECONDS_PER_DAY
    return (epoch > start - 0.5) & (epoch < end - 0.5)


def epoch_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a whole-second timestamp, rounding half away from zero.

    Invalid values and those outside the years 1 to 9999 (NaN, epoch milliseconds) become null.
    """
    return F.when(
        _is_valid_epoch(epoch), F.timestamp_seconds(F.round(epoch).cast("long"))
    )


def epoch_to_date(epoch: Column) -> Column:
    """Return the UTC date of :func:`epoch_to_timestamp`; 23:59:59.5 rounds to the next day."""
    return utc_date(epoch_to_timestamp(epoch))


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return F.unix_micros(timestamp) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(timestamp: Column | str) -> Column:
    """Return whole hours since the epoch; consecutive hours map to consecutive integers."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR)


def hour_start(hours_since_epoch: Column) -> Column:
    """Convert an :func:`epoch_hour` value to the timestamp at the start of that hour."""
    return F.timestamp_seconds(hours_since_epoch * SECONDS_PER_HOUR)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def ingest_partition(timestamp: Column | str) -> dict[str, Column]:
    """Return ``ingest_date`` and two-digit ``ingest_hour`` of a fetch time, for ``withColumns``."""
    hour_of_day = F.pmod(epoch_hour(timestamp), F.lit(24)).cast("string")
    return {
        "ingest_date": utc_date(timestamp),
        "ingest_hour": F.lpad(hour_of_day, 2, "0"),
    }


def date_in(day: Column, days: Collection[date | None]) -> Column:
    """Check whether a date is in ``days``, where ``None`` matches null. Never returns null."""
    epoch_days = [epoch_day(value) for value in days if value is not None]
    return F.when(day.isNull(), None in days).otherwise(
        F.unix_date(day).isin(epoch_days)
    )
