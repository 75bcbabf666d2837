"""Per-ride measures: duration, speed, tip per mile, calendar parts and buckets.

Timestamps are zone-less (``TIMESTAMP_NTZ``); every expression here reads their
wall-clock value, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ride_minutes(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Drop-off minus pickup in whole epoch seconds, divided by 60.

    Zero and negative durations are kept; a null timestamp gives null.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60.0)


def speed(distance: str | Column = "trip_distance", minutes: str | Column | None = None) -> Column:
    """Miles per minute; null when the duration is zero or either input is null."""
    m = ride_minutes() if minutes is None else _col(minutes)
    return F.try_divide(_col(distance), m)


def mph(miles_per_minute: Column) -> Column:
    """Converts miles per minute to miles per hour."""
    return miles_per_minute * F.lit(60.0)


def tip_per_mile(tip: str | Column = "tip_amount", distance: str | Column = "trip_distance") -> Column:
    """Tip divided by distance, 0.0 when the ratio is undefined or an input is null."""
    return F.coalesce(F.try_divide(_col(tip), _col(distance)), F.lit(0.0))


def hour_of_day(ts: str | Column = PICKUP) -> Column:
    """Hour of day (0-23) of a wall-clock timestamp."""
    return F.hour(_col(ts))


def pickup_date(ts: str | Column = PICKUP) -> Column:
    """Calendar date of a wall-clock timestamp as a ``yyyy-MM-dd`` string."""
    return F.to_date(_col(ts)).cast("string")


def whole_bucket(x: str | Column) -> Column:
    """Rounds to the nearest whole number, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(x), 0)
