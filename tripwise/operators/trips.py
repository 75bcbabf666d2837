"""Per-ride derived columns and zone labels attached to trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions.labels import payment_label
from tripwise.functions.measures import hour_of_day, mph, pickup_date, ride_minutes, speed, tip_per_mile

UNUSED_COLUMNS = ("VendorID", "store_and_fwd_flag", "RatecodeID")


def trip_features(trips: DataFrame) -> DataFrame:
    """Adds hour, date, duration, speed (miles per minute and per hour), tip per mile and payment label."""
    minutes = ride_minutes()
    return trips.select(
        "*",
        hour_of_day().alias("pickup_hour"),
        pickup_date().alias("pickup_date"),
        minutes.alias("ride_duration"),
        speed("trip_distance", minutes).alias("traffic"),
        mph(speed("trip_distance", minutes)).alias("mph"),
        tip_per_mile().alias("tip_per_mile"),
        payment_label().alias("payment_label"),
    )


def drop_unused(trips: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Removes the vendor, store-and-forward flag and rate code (and any ``extra``)."""
    return trips.drop(*UNUSED_COLUMNS, *extra)


def attach_label(
    trips: DataFrame, lookup: DataFrame, on: str = "PULocationID", name: str = "Zone"
) -> DataFrame:
    """Left-joins a (LocationID, Zone) lookup on a trip zone column; unmatched trips get null.

    ``lookup`` must already be marked for broadcast (see ``joins.broadcast_if_small``):
    the trip side is never shuffled, so a hot pickup zone costs nothing extra.
    """
    lk = lookup.select(F.col("LocationID").alias("_lid"), F.col("Zone").alias(name))
    return trips.join(lk, F.col(on) == F.col("_lid"), "left").drop("_lid")
