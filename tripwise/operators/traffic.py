"""Speed and activity of cleaned trips by hour of day, zone and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.measures import DROPOFF, PICKUP, hour_of_day, mph, speed


def hourly_tip_and_speed(trips: DataFrame) -> DataFrame:
    """Mean tip and mean per-trip speed (miles per minute, nulls skipped) per pickup hour."""
    return trips.groupBy(hour_of_day().alias("pickup_hour")).agg(
        F.avg("tip_amount").alias("average_tip"), F.avg(speed()).alias("average_traffic")
    )


def speed_by_origin(trips: DataFrame) -> DataFrame:
    """Mean per-trip speed (nulls skipped) per pickup zone."""
    return trips.groupBy("PULocationID").agg(F.avg(speed()).alias("average_traffic"))


def zone_hourly_speed(trips: DataFrame) -> DataFrame:
    """Rides and mean per-trip speed per pickup zone and hour."""
    return trips.groupBy("PULocationID", hour_of_day().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(speed()).alias("average_traffic")
    )


def label_hourly_speed(labelled: DataFrame) -> DataFrame:
    """Trips and mean per-trip speed per known pickup label and hour of day."""
    known = F.col("Zone").isNotNull() & (F.col("Zone") != "Unknown")
    return labelled.where(known).groupBy("Zone", hour_of_day().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(speed()).alias("average_traffic")
    )


def tip_by_speed(trips: DataFrame) -> DataFrame:
    """Mean tip per whole mile-per-hour band (rounded down); trips without a speed are left out."""
    band = F.floor(mph(speed())).cast("bigint")
    return (
        trips.select(band.alias("mph"), "tip_amount")
        .where(F.col("mph").isNotNull())
        .groupBy("mph")
        .agg(F.avg("tip_amount").alias("avg_tip_amount"), F.count(F.lit(1)).alias("trips"))
    )


def active_rides(trips: DataFrame) -> DataFrame:
    """Rides on the road per hour of day, counting every clock hour a ride spans once.

    A ride covering H clock hours adds H div 24 to every hour of day and one more to
    the H mod 24 hours from its pickup hour on. Rides are first counted by pickup hour and H,
    and each of these few classes then expands to at most 24 (hour, weight) rows. Rides
    ending before they start are left out.
    """
    pu_h = F.floor(F.unix_timestamp(PICKUP) / 3600)
    do_h = F.floor(F.unix_timestamp(DROPOFF) / 3600)
    spanned = (do_h - pu_h + 1).cast("bigint")
    rides = trips.where(F.col(DROPOFF) >= F.col(PICKUP)).select(
        hour_of_day().alias("h0"), spanned.alias("n")
    ).groupBy("h0", "n").agg(F.count(F.lit(1)).alias("rides"))
    offsets = F.sequence(F.lit(0).cast("bigint"), F.least(F.col("n"), F.lit(24)) - 1)
    expanded = rides.select("h0", "n", "rides", F.explode(offsets).alias("i"))
    weight = F.floor(F.col("n") / 24) + F.when(F.col("i") < F.col("n") % 24, 1).otherwise(0)
    hours = ((F.col("h0") + F.col("i")) % 24).cast("int")
    out = expanded.groupBy(hours.alias("hours")).agg(F.sum(weight * F.col("rides")).cast("bigint").alias("active_rides"))
    return out.where(F.col("active_rides") > 0)


def active_rides_stepped_hours(trips: DataFrame) -> DataFrame:
    """Hour expansion from pickup hour p to drop-off hour q minus one, counting down when p > q - 1.

    Rides are counted by their two hours first, so only these classes expand, each to at
    most 25 integers (23 down to -1 is the longest).
    """
    classes = trips.groupBy(hour_of_day(PICKUP).alias("p"), hour_of_day(DROPOFF).alias("q")).agg(F.count(F.lit(1)).alias("rides"))
    p, q = F.col("p"), F.col("q")
    step = F.when(p <= q - 1, F.lit(1)).otherwise(F.lit(-1))
    hours = F.explode(F.sequence(p, q - 1, step)).alias("hours")
    return classes.select("rides", hours).groupBy("hours").agg(F.sum("rides").alias("active_rides"))


def relative_activity(active: DataFrame) -> DataFrame:
    """Drops negative hours, then divides each count by the mean over the remaining hours.

    ``active`` has at most 25 rows, so the global window is safe.
    """
    kept = active.where(F.col("hours") >= 0)
    mean_hour = F.avg("active_rides").over(Window.partitionBy())
    return kept.select("hours", (F.col("active_rides") / mean_hour).alias("relative"))


def distinct_pickup_days(trips: DataFrame) -> DataFrame:
    """Distinct pickup dates, a null date counting as one more value."""
    d = F.to_date(PICKUP)
    return trips.agg(
        (F.count_distinct(d) + F.coalesce(F.max(d.isNull().cast("int")), F.lit(0))).cast("bigint").alias("days")
    )


def monthly_trip_volume(trips: DataFrame) -> DataFrame:
    """Rides and mean tip per calendar month of pickup."""
    month = F.trunc(F.to_date(PICKUP), "month")
    return trips.groupBy(month.alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("avg_tip")
    )
