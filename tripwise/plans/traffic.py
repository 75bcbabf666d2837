"""Speed and activity jobs over cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import traffic
from tripwise.operators.trips import attach_label
from tripwise.plans.common import CLEANED_TRIPS_SQL, SPEED_SQL, ZONE_LOOKUP_CTES_SQL, cleaned_trips
from tripwise.plans.zones import zone_lookup
from tripwise.sources.sinks import read_report, write_report
from tripwise.sources.workspace import new_folder


def hourly_tip_and_speed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean tip and mean speed per pickup hour, saved as a CSV report with a header."""
    out = out or new_folder(spark, "hourly_tip_and_speed", root)
    result = traffic.hourly_tip_and_speed(cleaned_trips(spark, root))
    write_report(result, out)
    return read_report(spark, out, result.schema)


def speed_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-trip speed per pickup zone."""
    return traffic.speed_by_origin(cleaned_trips(spark, root))


def zone_hourly_speed(spark: SparkSession, root: str) -> DataFrame:
    """Rides and mean per-trip speed per pickup zone and hour of day."""
    return traffic.zone_hourly_speed(cleaned_trips(spark, root))


def land_use_hourly_speed(spark: SparkSession, root: str) -> DataFrame:
    """Trips and mean speed per pickup land-use label and hour of day."""
    return traffic.label_hourly_speed(attach_label(cleaned_trips(spark, root), zone_lookup(spark, root)))


def tip_by_speed(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip and rides per whole mile-per-hour speed band."""
    return traffic.tip_by_speed(cleaned_trips(spark, root))


def active_rides_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rides on the road per hour of day, counting every clock hour a ride spans."""
    return traffic.active_rides(cleaned_trips(spark, root))


def active_rides_stepped_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hourly activity from pickup hour to drop-off hour minus one, stepping down when reversed."""
    return traffic.active_rides_stepped_hours(cleaned_trips(spark, root))


def relative_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each hour's stepped activity relative to the mean hour (negative hours dropped)."""
    return traffic.relative_activity(traffic.active_rides_stepped_hours(cleaned_trips(spark, root)))


def distinct_pickup_days(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct calendar days with a cleaned pickup."""
    return traffic.distinct_pickup_days(cleaned_trips(spark, root))


def monthly_trip_volume(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned trips and mean tip per calendar month of pickup."""
    return traffic.monthly_trip_volume(cleaned_trips(spark, root))


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

_C = f"({CLEANED_TRIPS_SQL})"

HOURLY_TIP_AND_SPEED_SQL = f"""
SELECT hour(tpep_pickup_datetime) AS pickup_hour, avg(tip_amount) AS average_tip, avg({SPEED_SQL}) AS average_traffic
FROM {_C} GROUP BY 1"""

SPEED_BY_ORIGIN_SQL = f"SELECT PULocationID, avg({SPEED_SQL}) AS average_traffic FROM {_C} GROUP BY 1"

ZONE_HOURLY_SPEED_SQL = f"""
SELECT PULocationID, hour(tpep_pickup_datetime) AS pickup_hour, count(*) AS trips, avg({SPEED_SQL}) AS average_traffic
FROM {_C} GROUP BY 1, 2"""

TIP_BY_SPEED_SQL = f"""
SELECT CAST(floor({SPEED_SQL} * 60) AS BIGINT) AS mph, avg(tip_amount) AS avg_tip_amount, count(*) AS trips
FROM {_C} WHERE {SPEED_SQL} IS NOT NULL GROUP BY 1"""

# Expands every ride into each clock hour it spans (no shortcut), then counts by hour of day.
ACTIVE_RIDES_BY_HOUR_SQL = f"""
SELECT CAST(h % 24 AS INTEGER) AS hours, count(*) AS active_rides FROM (
  SELECT UNNEST(range(epoch_us(tpep_pickup_datetime) // 3600000000,
                      epoch_us(tpep_dropoff_datetime) // 3600000000 + 1)) AS h
  FROM {_C} WHERE tpep_dropoff_datetime >= tpep_pickup_datetime)
GROUP BY 1"""

ACTIVE_RIDES_STEPPED_HOURS_SQL = f"""
SELECT CAST(h AS INTEGER) AS hours, count(*) AS active_rides FROM (
  SELECT UNNEST(CASE WHEN p <= q - 1 THEN range(p, q) ELSE range(p, q - 2, -1) END) AS h
  FROM (SELECT hour(tpep_pickup_datetime) AS p, hour(tpep_dropoff_datetime) AS q FROM {_C}))
GROUP BY 1"""

RELATIVE_HOURLY_ACTIVITY_SQL = f"""
SELECT hours, active_rides / avg(active_rides) OVER () AS relative
FROM ({ACTIVE_RIDES_STEPPED_HOURS_SQL}) WHERE hours >= 0"""

DISTINCT_PICKUP_DAYS_SQL = f"""
SELECT count(DISTINCT CAST(tpep_pickup_datetime AS DATE))
       + max(CASE WHEN tpep_pickup_datetime IS NULL THEN 1 ELSE 0 END) AS days
FROM {_C}"""

MONTHLY_TRIP_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month, count(*) AS trips,
       avg(tip_amount) AS avg_tip
FROM {_C} GROUP BY 1"""

LAND_USE_HOURLY_SPEED_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT k.Zone, hour(t.tpep_pickup_datetime) AS pickup_hour, count(*) AS trips,
       avg(t.trip_distance / NULLIF(((epoch_us(t.tpep_dropoff_datetime) // 1000000
                                      - epoch_us(t.tpep_pickup_datetime) // 1000000) / 60.0), 0)) AS average_traffic
FROM ({CLEANED_TRIPS_SQL}) t JOIN lookup k ON t.PULocationID = k.LocationID
WHERE k.Zone <> 'Unknown' GROUP BY 1, 2"""
