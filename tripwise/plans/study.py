"""Whole tip studies: from raw deliveries and buildings to what tips depend on, and how well they can be foretold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import comparison, prediction, tipping
from tripwise.operators.joins import broadcast_if_small
from tripwise.operators.trips import attach_label
from tripwise.plans.common import RIDE_MINUTES_SQL, ZONE_LOOKUP_CTES_SQL
from tripwise.plans.ingest import PREPARE_TRIPS_SQL, prepare_trips
from tripwise.plans.zones import ZONE_LOOKUP_HISTORY_SQL, zone_lookup, zone_lookup_history
from tripwise.sources.sinks import read_report, write_report
from tripwise.sources.workspace import new_folder


def tip_study_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Share of the variation in tips that pickup area, hour, distance, duration and speed each explain.

    Stores the cleaned trips by delivery month and the zone lookup, saves the report as one CSV
    file with a header and reads it back. Without ``out`` each report takes a new folder.
    """
    out = out or new_folder(spark, "tip_study_report", root)
    labelled = attach_label(prepare_trips(spark, root), zone_lookup(spark, root))
    report = tipping.explained_variation(labelled)
    write_report(report, out)
    return read_report(spark, out, report.schema)


def area_tips_like_for_like(spark: SparkSession, root: str) -> DataFrame:
    """Does the area matter for tips? Each area's rides beside rides of the same hour, distance and payment."""
    return comparison.tips_like_for_like(attach_label(prepare_trips(spark, root), zone_lookup(spark, root)))


def tip_by_route_pace(spark: SparkSession, root: str) -> DataFrame:
    """What traffic does to tips: rides that took longer than usual for their own route beside faster ones."""
    return comparison.tips_by_route_pace(prepare_trips(spark, root))


def tip_by_land_use_at_ride_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean tip per land-use label that the pickup zone had when the ride took place."""
    periods = comparison.label_periods(zone_lookup_history(spark, root))
    return comparison.tip_by_label_of_the_time(prepare_trips(spark, root), broadcast_if_small(periods))


def predict_later_tips(spark: SparkSession, root: str, first_test_month: str = "2022-01") -> DataFrame:
    """Learns tips from the deliveries before a month and reports how well they foretell those from it on."""
    trips, start = prepare_trips(spark, root), F.lit(f"{first_test_month}-01").cast("date")
    levels = prediction.learn_tips(trips.where(F.col("file_month") < start))
    return prediction.prediction_errors(prediction.predict_tips(trips.where(F.col("file_month") >= start), levels))


# Oracle SQL (DuckDB dialect) stating what the job returns; the tests compare.

TIP_STUDY_REPORT_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL},
used AS (
  SELECT tip_amount AS tip, l.Zone, hour(tpep_pickup_datetime) AS pickup_hour, round(trip_distance) AS distance,
         -- Adding 0 turns a negative zero into zero, whose text is another.
         round({RIDE_MINUTES_SQL}) + 0 AS duration, floor(trip_distance / {RIDE_MINUTES_SQL} * 60) + 0 AS speed
  FROM ({PREPARE_TRIPS_SQL}) t JOIN lookup l ON t.PULocationID = l.LocationID
  WHERE l.Zone <> 'Unknown' AND {RIDE_MINUTES_SQL} <> 0),
valued AS (
  SELECT 'pickup_land_use' AS factor, Zone AS value, tip FROM used
  UNION ALL SELECT 'pickup_hour', CAST(pickup_hour AS VARCHAR), tip FROM used
  UNION ALL SELECT 'distance', CAST(distance AS VARCHAR), tip FROM used
  UNION ALL SELECT 'duration', CAST(duration AS VARCHAR), tip FROM used
  UNION ALL SELECT 'speed', CAST(speed AS VARCHAR), tip FROM used),
overall AS (SELECT avg(tip) AS mean, var_pop(tip) * count(*) AS total FROM used),
per_value AS (SELECT factor, value, count(*) AS n, avg(tip) AS mean FROM valued GROUP BY factor, value)
SELECT factor, CAST(sum(n) AS BIGINT) AS trips, count(*) AS groups,
       sum(n * (g.mean - o.mean) ** 2) / NULLIF(any_value(o.total), 0) AS explained
FROM per_value g CROSS JOIN overall o GROUP BY factor"""

AREA_TIPS_LIKE_FOR_LIKE_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL},
used AS (
  SELECT l.Zone, tip_amount AS tip, hour(tpep_pickup_datetime) AS h, round(trip_distance) + 0 AS miles, payment_type AS paid
  FROM ({PREPARE_TRIPS_SQL}) t JOIN lookup l ON t.PULocationID = l.LocationID WHERE l.Zone <> 'Unknown'),
compared AS (SELECT *, avg(tip) OVER (PARTITION BY h, miles, paid) AS expected FROM used)
SELECT Zone, count(*) AS trips, avg(tip) AS tip_avg, avg(expected) AS expected_tip, avg(tip) / NULLIF(avg(expected), 0) AS ratio
FROM compared GROUP BY Zone"""

TIP_BY_ROUTE_PACE_SQL = f"""
WITH rides AS (
  SELECT *, epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000 AS seconds FROM ({PREPARE_TRIPS_SQL})
  WHERE PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)),
usual AS (SELECT PULocationID, DOLocationID, median(seconds) AS usual FROM rides WHERE seconds > 0 GROUP BY ALL)
SELECT CASE WHEN seconds > usual THEN 'slower' WHEN seconds < usual THEN 'faster' ELSE 'usual' END AS pace, count(*) AS trips,
       avg(tip_amount) AS tip_avg, sum(tip_amount) FILTER (fare_amount > 0) / sum(fare_amount) FILTER (fare_amount > 0) AS tip_rate
FROM rides JOIN usual USING (PULocationID, DOLocationID) WHERE seconds > 0 GROUP BY pace"""

TIP_BY_LAND_USE_AT_RIDE_TIME_SQL = f"""
WITH known AS (SELECT file_year, LocationID, Zone FROM ({ZONE_LOOKUP_HISTORY_SQL}) WHERE Zone <> 'Unknown'),
newest AS (SELECT LocationID, max_by(Zone, file_year) AS newest, min_by(Zone, file_year) AS oldest FROM known GROUP BY LocationID),
rides AS (SELECT row_number() OVER () AS ride, PULocationID, year(tpep_pickup_datetime) AS y, tip_amount FROM ({PREPARE_TRIPS_SQL})),
then_known AS (
  SELECT ride, max_by(k.Zone, k.file_year) AS Zone FROM rides r JOIN known k ON r.PULocationID = k.LocationID AND k.file_year <= r.y GROUP BY ride)
SELECT coalesce(t.Zone, n.oldest) AS Zone, count(*) AS trips, avg(tip_amount) AS tip_amount, count_if(coalesce(t.Zone, n.oldest) <> n.newest) AS relabelled
FROM rides r JOIN newest n ON r.PULocationID = n.LocationID LEFT JOIN then_known t USING (ride) GROUP BY 1"""
