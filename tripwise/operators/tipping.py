"""Tip statistics of cleaned trips by land use, hour, distance and payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.labels import payment_label
from tripwise.functions.measures import hour_of_day, mph, ride_minutes, speed, tip_per_mile, whole_bucket
from tripwise.operators.profile import value_quantiles

UNKNOWN = "Unknown"


def known_label(col: str = "Zone") -> Column:
    """True for a non-null label other than 'Unknown'."""
    return F.col(col).isNotNull() & (F.col(col) != UNKNOWN)


def tip_by_label(labelled: DataFrame, label: str = "Zone", with_trips: bool = False) -> DataFrame:
    """Mean tip per known label ('Unknown' and null dropped), highest first."""
    aggs = [F.avg("tip_amount").alias("tip_amount")]
    if with_trips:
        aggs.append(F.count(F.lit(1)).alias("trips"))
    out = labelled.where(known_label(label)).groupBy(F.col(label).alias("Zone")).agg(*aggs)
    return out.orderBy(F.desc("tip_amount"), F.asc("Zone"))


def tip_per_mile_by_label(labelled: DataFrame) -> DataFrame:
    """Mean and sample variance of tip per mile per label; 'Unknown' stays.

    Trips without a label are dropped, and so are labels with one trip (no variance).
    """
    ratio = tip_per_mile()
    out = (
        labelled.where(F.col("Zone").isNotNull())
        .groupBy("Zone")
        .agg(
            F.avg(ratio).alias("mean_tip_amount_by_dist"),
            F.var_samp(ratio).alias("variance_tip_amount_by_dist"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") > 1)
        .drop("_n")
    )
    return out.orderBy(F.desc("mean_tip_amount_by_dist"), F.asc("Zone"))


def tip_by_label_and_hour(labelled: DataFrame) -> DataFrame:
    """Mean tip and rides per known label and pickup hour."""
    return (
        labelled.where(known_label())
        .groupBy("Zone", hour_of_day().alias("pickup_hour"))
        .agg(F.avg("tip_amount").alias("avg_tip"), F.count(F.lit(1)).alias("trips"))
    )


def tip_by_label_and_year(labelled: DataFrame) -> DataFrame:
    """Trips and mean tip per known label and calendar year of pickup."""
    return (
        labelled.where(known_label())
        .groupBy("Zone", F.year("tpep_pickup_datetime").alias("pickup_year"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("avg_tip"))
    )


def tip_by_distance_band(trips: DataFrame) -> DataFrame:
    """Mean tip and rides per whole-mile distance band."""
    return trips.groupBy(whole_bucket("trip_distance").alias("distance_band")).agg(
        F.avg("tip_amount").alias("avg_tip"), F.count(F.lit(1)).alias("trips")
    )


def tip_quantiles_by_label(labelled: DataFrame) -> DataFrame:
    """Trip count, median and 90th percentile tip per known label."""
    q = value_quantiles(labelled.where(known_label()), "tip_amount", (0.5, 0.9), by=["Zone"])
    return q.select("Zone", F.col("n").alias("trips"), F.col("q")[0].alias("tip_p50"), F.col("q")[1].alias("tip_p90"))


def tipped_share_by_payment(trips: DataFrame) -> DataFrame:
    """Trips, trips with a positive tip, and their percentage per payment code."""
    out = trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(F.col("tip_amount") > 0).alias("tipped")
    )
    return out.select(
        "payment_type",
        payment_label("payment_type").alias("payment_label"),
        "trips",
        "tipped",
        (F.col("tipped") * 100.0 / F.col("trips")).alias("tipped_pct"),
    )


def explained_variation(labelled: DataFrame) -> DataFrame:
    """One row per factor: the trips used, the factor's groups and the share of tip variation between them.

    Uses trips with a known ``Zone`` and a duration other than 0. Distance and minutes are
    grouped by whole number, speed by whole mile per hour. ``explained`` is null when all tips are equal;
    without trips every factor has no groups. All factors are grouped in one pass over the trips.
    """
    minutes = ride_minutes()
    factors = {
        "pickup_land_use": F.col("Zone"),
        "pickup_hour": hour_of_day(),
        "distance": whole_bucket("trip_distance"),
        "duration": whole_bucket(minutes),
        "speed": F.floor(mph(speed("trip_distance", minutes))),
    }
    used = labelled.where(known_label() & (minutes != 0))
    used = used.select("tip_amount", *[value.alias(name) for name, value in factors.items()])
    n, mean, spread = used.agg(F.count(F.lit(1)), F.avg("tip_amount"), F.var_pop("tip_amount")).first()
    factor = F.coalesce(*[F.when(F.grouping(name) == 0, F.lit(name)) for name in factors])
    groups = used.groupingSets([[name] for name in factors], *factors).agg(
        factor.alias("factor"), F.count(F.lit(1)).alias("n"), F.avg("tip_amount").alias("mean")
    )
    between = F.sum(F.col("n") * F.pow(F.col("mean") - F.lit(mean), 2))
    # Rounding must not lift the share above 1.
    share = F.least(between / F.lit(spread * n), F.lit(1.0)) if spread else F.lit(None).cast("double")
    found = groups.groupBy("factor").agg(F.count(F.lit(1)).alias("groups"), share.alias("explained"))
    names = used.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    return names.join(found, "factor", "left").select(
        "factor", F.lit(n).cast("bigint").alias("trips"), F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"), "explained"
    )
