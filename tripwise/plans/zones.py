"""Zone labelling jobs: locate buildings, place them in zone shapes, label every zone."""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators import landuse
from tripwise.operators.joins import broadcast_if_small
from tripwise.operators.spatial import DEFAULT_CELL_SIZE
from tripwise.plans.common import (
    BUILDINGS_INSIDE_SQL,
    FINAL_LABEL_SQL,
    LOOKUP_SCHEMA,
    ZONE_LOOKUP_CTES_SQL,
    ZONING_CLASS_SQL,
    buildings,
    exists,
    zone_votes_sql,
    zones,
)
from tripwise.sources.listing import list_files
from tripwise.sources.sinks import write_table
from tripwise.sources.tables import BUILDING_LOTS, LOT_RELEASES, TAXI_ZONES, read_table, table_path
from tripwise.sources.workspace import new_folder, work_folder


def located_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building rows of all boroughs with usable (non-null, non-zero) coordinates."""
    return landuse.located_buildings(buildings(spark, root))


def building_zoning_classes(spark: SparkSession, root: str) -> DataFrame:
    """Land-use class of every building's zoning code."""
    return landuse.building_classes(buildings(spark, root))


def buildings_in_zones(spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Located buildings paired with the zone records strictly containing them."""
    inside = landuse.buildings_in_zones(buildings(spark, root), zones(spark, root), cell_size)
    z = zones(spark, root).select("ordinal", "LocationID")
    return inside.join(broadcast_if_small(z, landuse.MAX_ZONE_RECORDS), "ordinal").select("lot_id", "XCoord", "YCoord", "ordinal", "LocationID")


def _inside(spark: SparkSession, root: str, cell_size: float) -> DataFrame:
    return landuse.buildings_in_zones(buildings(spark, root), zones(spark, root), cell_size)


def zone_floor_areas(spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Building count and six floor-area sums per zone record holding a building."""
    return landuse.zone_floor_areas(_inside(spark, root, cell_size))


def dominant_land_use(spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Largest floor-area kind per zone record (by position); ``Unknown`` without buildings."""
    return landuse.dominant_land_use(zones(spark, root), _inside(spark, root, cell_size))


def modal_zoning_class(spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Most common zoning class per zone record (by position); ``Unknown`` without buildings."""
    return landuse.modal_zoning_class(zones(spark, root), _inside(spark, root, cell_size))


def zone_lookup_plan(spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """The (LocationID, Zone) lookup as a lazy plan, ids by zone position."""
    return landuse.zone_lookup_by_position(zones(spark, root), _inside(spark, root, cell_size))


def write_zone_lookup(spark: SparkSession, root: str, out: str, cell_size: float = DEFAULT_CELL_SIZE) -> None:
    """Stores the lookup as one small Parquet table at ``out``."""
    write_table(zone_lookup_plan(spark, root, cell_size).coalesce(1), out)


def build_zone_lookup(spark: SparkSession, root: str, out: str | None = None, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Whole labelling job: one land-use label per zone, stored as a table and read back.

    Without ``out`` each build takes a new folder, so queries that wait to read an earlier
    one keep their files.
    """
    out = out or new_folder(spark, "zone_lookup", root)
    write_zone_lookup(spark, root, out, cell_size)
    return spark.read.schema(LOOKUP_SCHEMA).parquet(out)


def zone_lookup_by_file_ids(spark: SparkSession, root: str, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Labels keyed by the ids written in the zone file, merging records that share an id."""
    return landuse.zone_lookup_by_file_id(buildings(spark, root), zones(spark, root), cell_size)


def zone_lookup_history(spark: SparkSession, root: str, out: str | None = None, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Label of every zone in each yearly release of the building files, beside the one before.

    The lookups of all releases are stored as one table, in a new folder unless ``out`` is given.
    """
    out = out or new_folder(spark, "zone_lookup_history", root)
    lookups = landuse.zone_lookup_by_release(read_table(spark, root, LOT_RELEASES), zones(spark, root), cell_size)
    write_table(lookups.coalesce(1), out)
    return landuse.with_previous_label(spark.read.schema(lookups.schema).parquet(out))


# The lookup has one row per zone record; broadcast it up to this many rows.
MAX_LOOKUP_ROWS = 1_000_000
# Jobs started from several threads of one application build the stored lookup once.
_LOOKUP_BUILD = threading.Lock()


def _source_stamp(spark: SparkSession, root: str) -> str:
    """Fingerprint of the zone and building files: their paths, sizes and change times, not their rows."""
    parts = []
    for table in (TAXI_ZONES, BUILDING_LOTS):
        files = list_files(spark, table_path(root, table))
        parts += files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first()
    return hashlib.sha1(repr(parts).encode()).hexdigest()[:16]


def zone_lookup(spark: SparkSession, root: str, lookup_path: str | None = None) -> DataFrame:
    """The stored (LocationID, Zone) lookup, built from the zone map and buildings if absent.

    The folder is named after the state of the source files, so a changed or added building
    file leads to a new lookup. A lookup counts as stored once its write committed
    (``_SUCCESS`` is present), so an interrupted build is simply redone. The result is
    marked for broadcast after a row-count check.
    """
    path = lookup_path or f"{work_folder(spark, 'zone_lookup', root)}/{_source_stamp(spark, root)}"
    with _LOOKUP_BUILD:
        if not exists(spark, f"{path}/_SUCCESS"):
            write_zone_lookup(spark, root, path)
    stored = spark.read.schema(LOOKUP_SCHEMA).parquet(path)
    return broadcast_if_small(stored, MAX_LOOKUP_ROWS)


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

LOCATED_BUILDINGS_SQL = """
SELECT lot_id, borough, ZoneDist1, ComArea, ResArea, OfficeArea, RetailArea, FactryArea, OtherArea, XCoord, YCoord
FROM building_lots
WHERE XCoord IS NOT NULL AND YCoord IS NOT NULL AND XCoord <> 0 AND YCoord <> 0"""

BUILDING_ZONING_CLASSES_SQL = f"SELECT lot_id, ZoneDist1, {ZONING_CLASS_SQL} AS zone_class FROM building_lots"

BUILDINGS_IN_ZONES_SQL = f"""
WITH {BUILDINGS_INSIDE_SQL}
SELECT i.lot_id, i.XCoord, i.YCoord, i.ordinal, z.LocationID FROM inb i JOIN taxi_zones z USING (ordinal)"""

ZONE_FLOOR_AREAS_SQL = f"""
WITH {BUILDINGS_INSIDE_SQL}
SELECT CAST(ordinal + 1 AS BIGINT) AS LocationID, count(*) AS buildings,
       sum(coalesce(ComArea, 0)) AS ComArea, sum(coalesce(ResArea, 0)) AS ResArea,
       sum(coalesce(OfficeArea, 0)) AS OfficeArea, sum(coalesce(RetailArea, 0)) AS RetailArea,
       sum(coalesce(FactryArea, 0)) AS FactryArea, sum(coalesce(OtherArea, 0)) AS OtherArea
FROM inb GROUP BY ordinal"""

DOMINANT_LAND_USE_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT LocationID, Zone FROM labelled"""

MODAL_ZONING_CLASS_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT LocationID, Zone2 FROM labelled"""

BUILD_ZONE_LOOKUP_SQL = f"""
WITH {ZONE_LOOKUP_CTES_SQL}
SELECT LocationID, Zone FROM lookup"""

ZONE_LOOKUP_BY_FILE_IDS_SQL = f"""
WITH {BUILDINGS_INSIDE_SQL},
per_id AS (SELECT DISTINCT i.x, i.y, z.LocationID FROM inside i JOIN taxi_zones z USING (ordinal)),
inb_id AS (SELECT l.*, p.LocationID FROM located l JOIN per_id p ON l.XCoord = p.x AND l.YCoord = p.y),
{zone_votes_sql("LocationID", "inb_id")},
labelled AS (
  SELECT k.LocationID, coalesce(v.Zone, 'Unknown') AS Zone, coalesce(m.Zone2, 'Unknown') AS Zone2
  FROM (SELECT DISTINCT LocationID FROM taxi_zones) k
  LEFT JOIN votes v ON k.LocationID IS NOT DISTINCT FROM v.LocationID
  LEFT JOIN modal m ON k.LocationID IS NOT DISTINCT FROM m.LocationID)
SELECT LocationID, {FINAL_LABEL_SQL} AS Zone FROM labelled"""


ZONE_LOOKUP_HISTORY_SQL = f"""
WITH building_lots AS (SELECT * FROM lot_releases), {BUILDINGS_INSIDE_SQL},
keyed AS (SELECT *, {{'ordinal': ordinal, 'file_year': file_year}} AS release_zone FROM inb),
{zone_votes_sql("release_zone", "keyed")},
labelled AS (
  SELECT r.file_year, CAST(z.ordinal + 1 AS BIGINT) AS LocationID, coalesce(v.Zone, 'Unknown') AS Zone, coalesce(m.Zone2, 'Unknown') AS Zone2
  FROM taxi_zones z CROSS JOIN (SELECT DISTINCT file_year FROM lot_releases) r
  LEFT JOIN votes v ON v.release_zone.ordinal = z.ordinal AND v.release_zone.file_year = r.file_year
  LEFT JOIN modal m ON m.release_zone.ordinal = z.ordinal AND m.release_zone.file_year = r.file_year),
final AS (SELECT file_year, LocationID, {FINAL_LABEL_SQL} AS Zone FROM labelled)
SELECT *, lag(Zone) OVER (PARTITION BY LocationID ORDER BY file_year) AS previous_zone FROM final"""
