"""Inputs shared by the jobs: typed trips, cleaned trips and the stored zone lookup."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripwise.schema import AREA_COLUMNS
from tripwise.sources.tables import BUILDING_LOTS, TAXI_ZONES, TRIP_RECORDS, read_table

LOOKUP_SCHEMA = T.StructType([T.StructField("LocationID", T.LongType()), T.StructField("Zone", T.StringType())])


def trips(spark: SparkSession, root: str) -> DataFrame:
    """Typed trip deliveries as stored, before cleaning."""
    return read_table(spark, root, TRIP_RECORDS)


def cleaned_trips(spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Typed trips passing the cleaning rules, repeats kept."""
    return clean_trips(trips(spark, root), rules)


def zones(spark: SparkSession, root: str) -> DataFrame:
    """Zone shape records: ordinal, LocationID, names and rings."""
    return read_table(spark, root, TAXI_ZONES)


def buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building lots of all boroughs, as stored."""
    return read_table(spark, root, BUILDING_LOTS)


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` can be listed (used to find commit markers of stored outputs)."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False



# Oracle SQL (DuckDB dialect) for the shared inputs, used by the tests as an
# independent statement of what the jobs compute.

CLEANED_TRIPS_SQL = """
SELECT * FROM trip_records
WHERE tip_amount BETWEEN 0 AND 100
  AND trip_distance BETWEEN 0 AND 85
  AND tpep_pickup_datetime >= file_month - INTERVAL 1 MONTH
  AND tpep_pickup_datetime < file_month + INTERVAL 2 MONTH
  AND tpep_dropoff_datetime >= file_month - INTERVAL 1 MONTH
  AND tpep_dropoff_datetime < file_month + INTERVAL 2 MONTH
"""

RIDE_MINUTES_SQL = (
    "((epoch_us(tpep_dropoff_datetime) // 1000000 - epoch_us(tpep_pickup_datetime) // 1000000) / 60.0)"
)
SPEED_SQL = f"(trip_distance / NULLIF({RIDE_MINUTES_SQL}, 0))"

PAYMENT_LABEL_SQL = """CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
  WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END"""

ZONING_CLASS_SQL = """CASE WHEN ZoneDist1 IS NULL THEN 'Unspecified'
  WHEN ZoneDist1 LIKE 'R%' THEN 'Residential'
  WHEN ZoneDist1 LIKE 'C%' THEN 'Commercial'
  WHEN ZoneDist1 LIKE '%/%' THEN 'Mixed'
  WHEN ZoneDist1 LIKE 'M%' THEN 'Manufacturing'
  WHEN ZoneDist1 = 'BPC' THEN 'Residential'
  WHEN ZoneDist1 IN ('PARK', 'PARKNYS', 'PARKUS') THEN 'Park'
  ELSE 'Unknown' END"""

# Brute-force containment: every distinct located point against every edge spanning
# its y, crossings found by the ray's x-intersection. Defines located, edges, inside.
BUILDINGS_INSIDE_SQL = """
located AS (
  SELECT * FROM building_lots
  WHERE XCoord IS NOT NULL AND YCoord IS NOT NULL AND XCoord <> 0 AND YCoord <> 0),
pts AS (SELECT DISTINCT XCoord AS x, YCoord AS y FROM located WHERE NOT isnan(XCoord) AND NOT isnan(YCoord)),
ring_list AS (SELECT ordinal, UNNEST(rings) AS ring FROM taxi_zones),
edge_idx AS (SELECT ordinal, ring, UNNEST(generate_series(1, len(ring) - 1)) AS i FROM ring_list),
edges AS (SELECT ordinal, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2 FROM edge_idx),
tests AS (
  SELECT p.x, p.y, e.ordinal, e.x1, e.y1, e.x2, e.y2,
         (e.x2 - e.x1) * (p.y - e.y1) - (p.x - e.x1) * (e.y2 - e.y1) AS cr
  FROM pts p JOIN edges e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)),
inside AS (
  SELECT x, y, ordinal FROM tests GROUP BY x, y, ordinal
  HAVING sum(CASE WHEN (y1 > y) <> (y2 > y)
                   AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or(cr = 0 AND x BETWEEN least(x1, x2) AND greatest(x1, x2))),
inb AS (
  SELECT l.*, i.ordinal FROM located l JOIN inside i ON l.XCoord = i.x AND l.YCoord = i.y)
"""


def zone_votes_sql(key: str, source: str) -> str:
    """CTEs ``votes_<key>`` (area sums, Zone) and ``modal_<key>`` (Zone2) over ``source`` rows."""
    areas = ", ".join(f"sum(coalesce({c}, 0)) AS {c}" for c in AREA_COLUMNS)
    return f"""
sums AS (SELECT {key}, count(*) AS buildings, {areas} FROM {source} GROUP BY {key}),
votes AS (
  SELECT {key}, CASE
    WHEN ComArea >= ResArea AND ComArea >= OfficeArea AND ComArea >= RetailArea AND ComArea >= FactryArea AND ComArea >= OtherArea THEN 'ComArea'
    WHEN ResArea >= OfficeArea AND ResArea >= RetailArea AND ResArea >= FactryArea AND ResArea >= OtherArea THEN 'ResArea'
    WHEN OfficeArea >= RetailArea AND OfficeArea >= FactryArea AND OfficeArea >= OtherArea THEN 'OfficeArea'
    WHEN RetailArea >= FactryArea AND RetailArea >= OtherArea THEN 'RetailArea'
    WHEN FactryArea >= OtherArea THEN 'FactryArea'
    ELSE 'OtherArea' END AS Zone
  FROM sums),
class_counts AS (SELECT {key}, {ZONING_CLASS_SQL} AS cls, count(*) AS n FROM {source} GROUP BY ALL),
modal AS (
  SELECT {key}, cls AS Zone2 FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY n DESC, cls) AS rn FROM class_counts)
  WHERE rn = 1)
"""


FINAL_LABEL_SQL = """CASE WHEN Zone2 = 'Park' THEN 'Park'
  WHEN LocationID IN (1, 132, 138) THEN 'Airport'
  WHEN LocationID = 199 THEN 'Jail'
  WHEN Zone = 'ComArea' THEN 'Commercial'
  WHEN Zone = 'ResArea' THEN 'Residential'
  ELSE Zone END"""

# (LocationID, Zone) by zone position, as a list of CTEs ending in ``lookup``.
ZONE_LOOKUP_CTES_SQL = f"""{BUILDINGS_INSIDE_SQL},
{zone_votes_sql("ordinal", "inb")},
labelled AS (
  SELECT CAST(z.ordinal + 1 AS BIGINT) AS LocationID,
         coalesce(v.Zone, 'Unknown') AS Zone, coalesce(m.Zone2, 'Unknown') AS Zone2
  FROM taxi_zones z LEFT JOIN votes v USING (ordinal) LEFT JOIN modal m USING (ordinal)),
lookup AS (SELECT LocationID, {FINAL_LABEL_SQL} AS Zone FROM labelled)
"""
