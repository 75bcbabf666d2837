"""Land-use labelling of zones from the buildings inside them.

A zone's label comes from two votes over its located buildings: the floor-area kind
with the largest total (ties to the earlier kind, so all zeros give ``ComArea``) and
the most common zoning class (ties to the alphabetically first). Final rules then
apply: a Park majority wins, then fixed ids (airports, the jail), then the area kind,
with ``ComArea`` and ``ResArea`` renamed. Zones without buildings are ``Unknown``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.labels import final_zone_label, zoning_class
from tripwise.operators.joins import broadcast_if_small
from tripwise.operators.spatial import (
    DEFAULT_CELL_SIZE,
    containing_records,
    join_on_coordinates,
    points_in_polygons,
)
from tripwise.schema import AREA_COLUMNS

UNKNOWN = "Unknown"
# Zone records are broadcast to the building side up to this many rows.
MAX_ZONE_RECORDS = 100_000


def position_ids(zones: DataFrame) -> DataFrame:
    """Zone records with ``LocationID`` set to their 1-based position in the zone file.

    The position is the stored ``ordinal`` plus one, so no global sort is needed.
    """
    return zones.withColumn("LocationID", (F.col("ordinal") + 1).cast("bigint"))


def make_point(x: str = "XCoord", y: str = "YCoord") -> Column:
    """A planar point (struct of x, y) in the zone map's coordinates; no projection is applied."""
    return F.struct(F.col(x).alias("x"), F.col(y).alias("y"))


def located_buildings(buildings: DataFrame, *extra: str) -> DataFrame:
    """Building rows whose coordinates are both non-null and non-zero; repeats stay.

    ``extra`` names columns to keep beside the usual ones.
    """
    cols = [*extra, "lot_id", "borough", "ZoneDist1", *AREA_COLUMNS, "XCoord", "YCoord"]
    ok = F.col("XCoord").isNotNull() & F.col("YCoord").isNotNull() & (F.col("XCoord") != 0) & (F.col("YCoord") != 0)
    return buildings.where(ok).select(*cols)


def building_classes(buildings: DataFrame) -> DataFrame:
    """Every building row with its zoning class."""
    return buildings.select("lot_id", "ZoneDist1", zoning_class("ZoneDist1").alias("zone_class"))


def buildings_in_zones(buildings: DataFrame, zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Each located building row paired with every zone record strictly containing it."""
    located = located_buildings(buildings)
    records = zones.select("ordinal", "rings")
    return points_in_polygons(located, records, cell_size=cell_size)


def _area_sums() -> list[Column]:
    """Count of building rows and the six area sums, a null area counting 0."""
    sums = [F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in AREA_COLUMNS]
    return [F.count(F.lit(1)).alias("buildings"), *sums]


def _zone_votes(inside: DataFrame, *keys: str) -> DataFrame:
    """Per zone key: building count, six area sums and the modal class (ties to the lowest)."""
    modal = F.mode(zoning_class("ZoneDist1"), deterministic=True).alias("Zone2")
    return inside.groupBy(*keys).agg(*_area_sums(), modal)


def dominant_area() -> Column:
    """Name of the largest area sum, ties to the earlier kind in ``AREA_COLUMNS``."""
    candidates = [
        F.struct(F.col(c).alias("v"), F.lit(-i).alias("rank"), F.lit(c).alias("name"))
        for i, c in enumerate(AREA_COLUMNS)
    ]
    return F.array_max(F.array(*candidates))["name"]


def zone_floor_areas(inside: DataFrame) -> DataFrame:
    """Per zone record holding a building: LocationID (position), buildings, area sums."""
    agg = inside.groupBy("ordinal").agg(*_area_sums())
    return agg.select((F.col("ordinal") + 1).cast("bigint").alias("LocationID"), "buildings", *AREA_COLUMNS)


def label_zones(zone_keys: DataFrame, inside: DataFrame, *keys: str) -> DataFrame:
    """Every zone key (of one or more columns) with ``Zone`` (dominant area kind) and ``Zone2`` (modal class).

    ``zone_keys`` lists each key once (a few hundred rows); ``inside`` pairs building
    rows with keys. The vote is one grouped aggregate; the left join keeps zones
    without buildings, which become ``Unknown``.
    """
    votes = _zone_votes(inside, *keys).withColumnsRenamed({k: f"_{k}" for k in keys})
    # Records without an id form one zone of their own, so nulls must meet.
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    joined = zone_keys.join(votes, same, "left")
    has = F.col("buildings").isNotNull()
    return joined.select(
        *keys,
        F.when(has, dominant_area()).otherwise(F.lit(UNKNOWN)).alias("Zone"),
        F.coalesce(F.col("Zone2"), F.lit(UNKNOWN)).alias("Zone2"),
    )


def zone_lookup_by_position(zones: DataFrame, inside: DataFrame) -> DataFrame:
    """Final (LocationID, Zone) per zone record, the id being its position (ordinal + 1)."""
    labels = label_zones(zones.select("ordinal"), inside, "ordinal")
    lid = (F.col("ordinal") + 1).cast("bigint")
    return labels.select(lid.alias("LocationID"), final_zone_label(lid, "Zone", "Zone2").alias("Zone"))


def zone_lookup_by_release(
    releases: DataFrame, zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE, release: str = "file_year"
) -> DataFrame:
    """Final (release, LocationID, Zone) for every zone record and every release of the buildings.

    A lot keeps its coordinates over the releases, so the shapes are searched once per
    distinct point of all releases, and the votes are then counted per release.
    """
    inside = points_in_polygons(located_buildings(releases, release), zones.select("ordinal", "rings"), cell_size=cell_size)
    # A handful of releases: each zone record is repeated for every one of them.
    present = sorted(row[0] for row in releases.select(release).distinct().collect())
    known = F.array(*map(F.lit, present)).cast(f"array<{releases.schema[release].dataType.simpleString()}>")
    labels = label_zones(zones.select("ordinal", F.explode(known).alias(release)), inside, "ordinal", release)
    lid = (F.col("ordinal") + 1).cast("bigint")
    return labels.select(release, lid.alias("LocationID"), final_zone_label(lid, "Zone", "Zone2").alias("Zone"))


def with_previous_label(lookups: DataFrame, release: str = "file_year") -> DataFrame:
    """Adds ``previous_zone``, the zone's label in the release before; null in the first one."""
    earlier = Window.partitionBy("LocationID").orderBy(release)
    return lookups.withColumn("previous_zone", F.lag("Zone").over(earlier))


def zone_lookup_by_file_id(buildings: DataFrame, zones: DataFrame, cell_size: float = DEFAULT_CELL_SIZE) -> DataFrame:
    """Final (LocationID, Zone) per id written in the zone file.

    Records sharing an id form one zone; a building inside several of them counts once,
    because containment is resolved per distinct coordinate and id before the join back.
    """
    located = located_buildings(buildings)
    coords = located.select(F.col("XCoord").alias("px"), F.col("YCoord").alias("py"))
    found = containing_records(coords, zones.select("ordinal", "rings"), "ordinal", cell_size)
    ids = zones.select("ordinal", "LocationID")
    per_id = found.join(broadcast_if_small(ids, MAX_ZONE_RECORDS), "ordinal")
    per_id = per_id.select("px", "py", "LocationID").distinct()
    inside = join_on_coordinates(located, per_id)
    keys = zones.select("LocationID").distinct()
    labels = label_zones(keys, inside, "LocationID")
    return labels.select("LocationID", final_zone_label("LocationID", "Zone", "Zone2").alias("Zone"))


def dominant_land_use(zones: DataFrame, inside: DataFrame) -> DataFrame:
    """Largest floor-area kind per zone record (``Unknown`` without buildings)."""
    labels = label_zones(zones.select("ordinal"), inside, "ordinal")
    return labels.select((F.col("ordinal") + 1).cast("bigint").alias("LocationID"), "Zone")


def modal_zoning_class(zones: DataFrame, inside: DataFrame) -> DataFrame:
    """Most common zoning class per zone record (``Unknown`` without buildings)."""
    labels = label_zones(zones.select("ordinal"), inside, "ordinal")
    return labels.select((F.col("ordinal") + 1).cast("bigint").alias("LocationID"), "Zone2")
