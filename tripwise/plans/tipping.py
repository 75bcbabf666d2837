"""Tip statistics of cleaned trips by land use of the pickup or drop-off zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions.measures import hour_of_day, ride_minutes, speed
from tripwise.operators import modeling, tipping
from tripwise.operators.trips import attach_label, drop_unused
from tripwise.plans.common import (
    CLEANED_TRIPS_SQL,
    PAYMENT_LABEL_SQL,
    RIDE_MINUTES_SQL,
    SPEED_SQL,
    ZONE_LOOKUP_CTES_SQL,
    cleaned_trips,
)
from tripwise.plans.zones import zone_lookup

# Zone ids covered by the position-keyed lookup.
FIRST_ZONE_ID, LAST_ZONE_ID = 1, 263


def attach_pickup_land_use(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips without the unused columns, plus the pickup zone's label."""
    return attach_label(drop_unused(cleaned_trips(spark, root)), zone_lookup(spark, root))


def tip_by_land_use(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip per known pickup land-use label, highest first."""
    return tipping.tip_by_label(attach_label(cleaned_trips(spark, root), zone_lookup(spark, root)))


def tip_per_mile_by_land_use(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample variance of tip per mile per pickup land-use label."""
    return tipping.tip_per_mile_by_label(attach_label(cleaned_trips(spark, root), zone_lookup(spark, root)))


def dropoff_tip_by_land_use(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip and rides per known drop-off land-use label."""
    labelled = attach_label(cleaned_trips(spark, root), zone_lookup(spark, root), on="DOLocationID")
    return tipping.tip_by_label(labelled, with_trips=True)


def tip_by_land_use_and_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip and rides per known pickup land-use label and hour of day."""
    return tipping.tip_by_label_and_hour(attach_label(cleaned_trips(spark, root), zone_lookup(spark, root)))


def tip_by_land_use_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean tip per pickup land-use label and pickup year: is the ranking stable over time?"""
    return tipping.tip_by_label_and_year(attach_label(cleaned_trips(spark, root), zone_lookup(spark, root)))


def approx_tip_quantiles_by_land_use(spark: SparkSession, root: str) -> DataFrame:
    """Rides and approximate median and 90th percentile tip per known pickup label."""
    return tipping.tip_quantiles_by_label(attach_label(cleaned_trips(spark, root), zone_lookup(spark, root)))


def tip_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip and rides per whole-mile distance band."""
    return tipping.tip_by_distance_band(cleaned_trips(spark, root))


def tipped_share_by_payment(spark: SparkSession, root: str) -> DataFrame:
    """Share of cleaned trips with a positive tip per payment code."""
    return tipping.tipped_share_by_payment(cleaned_trips(spark, root))


def tip_factor_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of the tip with distance, minutes, speed and hour (rows with a speed)."""
    minutes = ride_minutes()
    rows = cleaned_trips(spark, root).select(
        "tip_amount",
        "trip_distance",
        minutes.alias("minutes"),
        speed("trip_distance", minutes).alias("speed"),
        hour_of_day().cast("double").alias("pickup_hour"),
    ).where(F.col("speed").isNotNull())
    return modeling.correlations(rows, "tip_amount", ["trip_distance", "minutes", "speed", "pickup_hour"])


def tip_least_squares_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of the tip on distance and minutes over cleaned trips."""
    rows = cleaned_trips(spark, root).select("tip_amount", "trip_distance", ride_minutes().alias("minutes"))
    return modeling.least_squares_two(rows, "tip_amount", "trip_distance", "minutes")


def unlabelled_trip_zones(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips per pickup id outside the labelled range (null its own group)."""
    pu = F.col("PULocationID")
    outside = pu.isNull() | ~pu.between(FIRST_ZONE_ID, LAST_ZONE_ID)
    return cleaned_trips(spark, root).where(outside).groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trips"))


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

_LABELLED = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT t.*, k.Zone FROM ({CLEANED_TRIPS_SQL}) t LEFT JOIN lookup k ON t.PULocationID = k.LocationID"""

ATTACH_PICKUP_LAND_USE_SQL = f"""
SELECT * EXCLUDE (VendorID, store_and_fwd_flag, RatecodeID) FROM ({_LABELLED})"""

TIP_BY_LAND_USE_SQL = f"""
SELECT Zone, avg(tip_amount) AS tip_amount FROM ({_LABELLED})
WHERE Zone IS NOT NULL AND Zone <> 'Unknown' GROUP BY Zone ORDER BY tip_amount DESC, Zone"""

TIP_PER_MILE_BY_LAND_USE_SQL = f"""
SELECT Zone, avg(r) AS mean_tip_amount_by_dist, var_samp(r) AS variance_tip_amount_by_dist FROM (
  SELECT Zone, coalesce(tip_amount / NULLIF(trip_distance, 0), 0.0) AS r FROM ({_LABELLED}) WHERE Zone IS NOT NULL)
GROUP BY Zone HAVING count(*) > 1 ORDER BY mean_tip_amount_by_dist DESC, Zone"""

DROPOFF_TIP_BY_LAND_USE_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT k.Zone, avg(t.tip_amount) AS tip_amount, count(*) AS trips
FROM ({CLEANED_TRIPS_SQL}) t JOIN lookup k ON t.DOLocationID = k.LocationID
WHERE k.Zone <> 'Unknown' GROUP BY k.Zone ORDER BY tip_amount DESC, k.Zone"""

TIP_BY_LAND_USE_AND_HOUR_SQL = f"""
SELECT Zone, hour(tpep_pickup_datetime) AS pickup_hour, avg(tip_amount) AS avg_tip, count(*) AS trips
FROM ({_LABELLED}) WHERE Zone IS NOT NULL AND Zone <> 'Unknown' GROUP BY 1, 2"""

TIP_BY_LAND_USE_AND_YEAR_SQL = f"""
SELECT Zone, year(tpep_pickup_datetime) AS pickup_year, count(*) AS trips, avg(tip_amount) AS avg_tip
FROM ({_LABELLED}) WHERE Zone IS NOT NULL AND Zone <> 'Unknown' GROUP BY 1, 2"""

TIP_BY_DISTANCE_BAND_SQL = f"""
SELECT round(trip_distance) + 0.0 AS distance_band, avg(tip_amount) AS avg_tip, count(*) AS trips
FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1"""

TIPPED_SHARE_BY_PAYMENT_SQL = f"""
SELECT payment_type, {PAYMENT_LABEL_SQL} AS payment_label, count(*) AS trips, count_if(tip_amount > 0) AS tipped,
       100.0 * count_if(tip_amount > 0) / count(*) AS tipped_pct
FROM ({CLEANED_TRIPS_SQL}) GROUP BY payment_type"""

TIP_FACTOR_CORRELATIONS_SQL = f"""
WITH r AS (
  SELECT tip_amount, trip_distance, {RIDE_MINUTES_SQL} AS minutes, {SPEED_SQL} AS speed,
         CAST(hour(tpep_pickup_datetime) AS DOUBLE) AS pickup_hour
  FROM ({CLEANED_TRIPS_SQL}) WHERE {SPEED_SQL} IS NOT NULL)
SELECT 'trip_distance' AS factor, count(*) AS pairs, corr(tip_amount, trip_distance) AS correlation FROM r
UNION ALL SELECT 'minutes', count(*), corr(tip_amount, minutes) FROM r
UNION ALL SELECT 'speed', count(*), corr(tip_amount, speed) FROM r
UNION ALL SELECT 'pickup_hour', count(*), corr(tip_amount, pickup_hour) FROM r"""

UNLABELLED_TRIP_ZONES_SQL = f"""
SELECT PULocationID, count(*) AS trips FROM ({CLEANED_TRIPS_SQL})
WHERE PULocationID IS NULL OR PULocationID NOT BETWEEN 1 AND 263 GROUP BY 1"""
