"""Origin-destination flow jobs over cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators import flows
from tripwise.operators.trips import attach_label
from tripwise.plans.common import CLEANED_TRIPS_SQL, ZONE_LOOKUP_CTES_SQL, cleaned_trips, zones
from tripwise.plans.zones import zone_lookup
from tripwise.sources.sinks import write_single_csv
from tripwise.sources.workspace import new_folder

OD_SCHEMA = T.StructType(
    [
        T.StructField("pickup_hour", T.IntegerType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("avg_tip", T.DoubleType()),
    ]
)
# Outline points of all zones, 16 bytes each, that may be sent to every task.
MAX_SHAPE_POINTS = 2_000_000


def broadcast_shapes(records: DataFrame, max_points: int = MAX_SHAPE_POINTS) -> DataFrame:
    """Marks zone records for broadcast while their outlines have few enough points."""
    points = records.agg(F.sum(F.size(F.flatten("rings")))).first()[0]
    return F.broadcast(records) if (points or 0) <= max_points else records


def od_hourly_flows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly OD cells written as one headerless CSV file (overwritten), then read back."""
    out = out or new_folder(spark, "od_hourly_flows", root)
    write_single_csv(flows.od_cells(cleaned_trips(spark, root)), out)
    return spark.read.schema(OD_SCHEMA).csv(out)


def od_flows_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OD cells rolled up to origins, each cell mean weighing the same."""
    return flows.od_by_origin(flows.od_cells(cleaned_trips(spark, root)))


def od_flows_by_origin_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OD cells rolled up to origins, each cell mean weighted by its rides."""
    return flows.od_by_origin(flows.od_cells(cleaned_trips(spark, root)), weighted=True)


def od_flows_with_zone_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Hourly OD cells with the origin zone's shape and names, ready for mapping."""
    return flows.attach_zone_shapes(flows.od_cells(cleaned_trips(spark, root)), broadcast_shapes(zones(spark, root)))


def land_use_hourly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Rides and mean tip between pickup and drop-off land-use labels per hour."""
    lookup = zone_lookup(spark, root)
    labelled = attach_label(cleaned_trips(spark, root), lookup, on="PULocationID", name="pickup_zone")
    labelled = attach_label(labelled, lookup, on="DOLocationID", name="dropoff_zone")
    return flows.land_use_flows(labelled)


def destination_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """How each hour's rides split over destinations."""
    return flows.destination_share(cleaned_trips(spark, root))


def top_routes_by_hour(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The busiest origin-destination pairs of each hour of day."""
    return flows.top_routes(cleaned_trips(spark, root), n)


def approx_route_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Exact rides and an estimate of distinct routes used per hour of day."""
    return flows.approx_route_counts(cleaned_trips(spark, root))


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

OD_HOURLY_FLOWS_SQL = f"""
SELECT hour(tpep_pickup_datetime) AS pickup_hour, PULocationID, DOLocationID, count(*) AS count,
       avg(tip_amount) AS avg_tip
FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1, 2, 3"""

OD_FLOWS_BY_ORIGIN_SQL = f"""
SELECT PULocationID AS LocationID, sum(count) AS count, avg(avg_tip) AS avg_tip
FROM ({OD_HOURLY_FLOWS_SQL}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1"""

OD_FLOWS_BY_ORIGIN_WEIGHTED_SQL = f"""
SELECT PULocationID AS LocationID, count(*) AS count, avg(tip_amount) AS avg_tip
FROM ({CLEANED_TRIPS_SQL}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1"""

OD_FLOWS_WITH_ZONE_SHAPES_SQL = f"""
SELECT c.*, z.ordinal, z.zone_name, z.borough, z.rings
FROM ({OD_HOURLY_FLOWS_SQL}) c JOIN taxi_zones z ON c.PULocationID = z.LocationID"""

LAND_USE_HOURLY_FLOWS_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT hour(t.tpep_pickup_datetime) AS pickup_hour, p.Zone AS pickup_zone, d.Zone AS dropoff_zone,
       count(*) AS trips, avg(t.tip_amount) AS avg_tip
FROM ({CLEANED_TRIPS_SQL}) t
LEFT JOIN lookup p ON t.PULocationID = p.LocationID
LEFT JOIN lookup d ON t.DOLocationID = d.LocationID
GROUP BY 1, 2, 3"""

DESTINATION_SHARE_BY_HOUR_SQL = f"""
SELECT pickup_hour, DOLocationID, trips, trips / sum(trips) OVER (PARTITION BY pickup_hour) AS share FROM (
  SELECT hour(tpep_pickup_datetime) AS pickup_hour, DOLocationID, count(*) AS trips
  FROM ({CLEANED_TRIPS_SQL}) GROUP BY 1, 2)"""

TOP_ROUTES_BY_HOUR_SQL = f"""
SELECT pickup_hour, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_hour ORDER BY trips DESC, PULocationID, DOLocationID) AS rank
  FROM (SELECT hour(tpep_pickup_datetime) AS pickup_hour, PULocationID, DOLocationID, count(*) AS trips
        FROM ({CLEANED_TRIPS_SQL}) WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10"""
