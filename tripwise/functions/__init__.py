"""Column expressions shared by the jobs. All are built-in Spark expressions."""

from tripwise.functions.measures import (
    hour_of_day,
    mph,
    pickup_date,
    ride_minutes,
    speed,
    tip_per_mile,
    whole_bucket,
)
from tripwise.functions.labels import final_zone_label, payment_label, zoning_class
from tripwise.functions.text import (
    decimal_or_null,
    file_month_from_name,
    integer_part_or_null,
    strip_one_cr,
    timestamp_or_null,
)

__all__ = [
    "decimal_or_null",
    "file_month_from_name",
    "final_zone_label",
    "hour_of_day",
    "integer_part_or_null",
    "mph",
    "payment_label",
    "pickup_date",
    "ride_minutes",
    "speed",
    "strip_one_cr",
    "timestamp_or_null",
    "tip_per_mile",
    "whole_bucket",
    "zoning_class",
]
