"""Distributed point-in-polygon join.

Spark has no spatial predicate, and a bare containment test between points and
polygons would plan as a nested-loop join. Instead the zone map is cut into keys
that turn the test into two equi-joins:

1. Each zone record's bounding box is exploded into grid cells. Cells that no edge of the
   record touches lie wholly inside or outside of it, as their centre tells; the outer
   ones are dropped. A point joins the records that have its cell (one cell per point, so
   no pair repeats), and in a cell wholly inside a record that is the answer.
2. Each ring edge is filed under every horizontal band of cells it spans. The remaining
   pairs of point and record join only the record's edges in the point's band:
   a horizontal ray from a point strictly inside a ring must cross an edge in it.

Per pair, a ray towards +x counts crossings; the point is inside when the count is
odd (even-odd rule, so holes and detached parts work) and it lies on no edge or
vertex. Distinct coordinates are tested once and joined back to the point rows.

Both key tables are derived from the zone map (a few hundred records), so they are
broadcast after a row-count check; beyond the limit they are shuffled instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.joins import broadcast_if_small

# Small enough that nine in ten buildings lie in cells without an edge.
DEFAULT_CELL_SIZE = 500.0
MAX_BROADCAST_ROWS = 2_000_000


def _closed(ring: Column) -> Column:
    """A ring whose last point equals its first (appends the first point if needed)."""
    first, last = F.get(ring, 0), F.get(ring, F.size(ring) - 1)
    return F.when(first == last, ring).otherwise(F.concat(ring, F.array(first)))


def ring_edges(zones: DataFrame, key: str = "ordinal") -> DataFrame:
    """One row per ring edge: (key, x1, y1, x2, y2)."""
    rings = zones.select(key, F.explode("rings").alias("ring")).where(F.size("ring") >= 2)
    ring = _closed(F.col("ring"))
    n = F.size(ring) - 1
    edges = F.zip_with(
        F.slice(ring, 1, n),
        F.slice(ring, 2, n),
        lambda a, b: F.struct(
            a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")
        ),
    )
    return rings.select(key, F.inline(edges))


def _cell(v: Column, cell_size: float) -> Column:
    return F.floor(v / F.lit(cell_size)).cast("bigint")


def _span(lo: Column, hi: Column, cell_size: float) -> Column:
    return F.sequence(_cell(lo, cell_size), _cell(hi, cell_size))


def box_cells(zones: DataFrame, cell_size: float, key: str = "ordinal") -> DataFrame:
    """(key, cx, cy) for every grid cell touched by a record's bounding box."""
    pts = zones.select(key, F.explode(F.flatten("rings")).alias("p"))
    box = pts.groupBy(key).agg(
        F.min("p.x").alias("minx"), F.max("p.x").alias("maxx"),
        F.min("p.y").alias("miny"), F.max("p.y").alias("maxy"),
    )
    columns = box.select(
        key, "miny", "maxy", F.explode(_span(F.col("minx"), F.col("maxx"), cell_size)).alias("cx")
    )
    return columns.select(key, "cx", F.explode(_span(F.col("miny"), F.col("maxy"), cell_size)).alias("cy"))


def banded_edges(zones: DataFrame, cell_size: float, key: str = "ordinal") -> DataFrame:
    """Edges filed under every horizontal band (``cy``) they span."""
    e = ring_edges(zones, key)
    band = _span(F.least("y1", "y2"), F.greatest("y1", "y2"), cell_size)
    return e.select(key, "x1", "y1", "x2", "y2", F.explode(band).alias("cy"))


def edge_cells(edges: DataFrame, cell_size: float, key: str = "ordinal") -> DataFrame:
    """(key, cx, cy) for every grid cell that a banded edge touches, border included, once per edge."""
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    # Where the edge enters and leaves the band; level edges lie in it from end to end.
    ends = [F.greatest(F.least(y1, y2), F.col("cy") * cell_size), F.least(F.greatest(y1, y2), (F.col("cy") + 1) * cell_size)]
    at = [F.when(y1 == y2, x).otherwise(x1 + (y - y1) * F.try_divide(x2 - x1, y2 - y1)) for x, y in zip((x1, x2), ends, strict=True)]
    # Far more than rounding can move a crossing, and far less than a cell.
    margin = cell_size * 1e-6
    touched = _span(F.least(*at) - margin, F.greatest(*at) + margin, cell_size)
    return edges.select(key, "cy", F.explode(touched).alias("cx"))


def zone_cells(zones: DataFrame, edges: DataFrame, cell_size: float, key: str = "ordinal") -> DataFrame:
    """(key, cx, cy, whole) for the grid cells that share a point with a record.

    ``whole`` cells lie in the record with all their points. ``edges`` are its banded edges. A
    cell is told by its centre unless an edge touches it or runs along the band above or below
    it so closely that rounding could matter.
    """
    near = edge_cells(edges, cell_size, key).select(key, "cx", F.explode(F.array(F.col("cy") - 1, "cy", F.col("cy") + 1)).alias("cy"))
    cells = box_cells(zones, cell_size, key).join(near.distinct().withColumn("near", F.lit(True)), [key, "cx", "cy"], "left")
    centre = [((F.col(c) + 0.5) * cell_size).alias(p) for c, p in (("cx", "px"), ("cy", "py"))]
    clear = cells.where("near IS NULL").select(key, "cx", "cy", *centre)
    inside = crossing_test(clear, edges, key).select(key, _cell(F.col("px"), cell_size).alias("cx"), _cell(F.col("py"), cell_size).alias("cy"))
    return inside.withColumn("whole", F.lit(True)).union(cells.where("near").select(key, "cx", "cy", F.lit(False)))


def crossing_test(pairs: DataFrame, edges: DataFrame, key: str = "ordinal") -> DataFrame:
    """(px, py, key) for the pairs of point and record, with the point's band ``cy``, that lie strictly inside."""
    px, py = F.col("px"), F.col("py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    spans = (y1 > py) != (y2 > py)
    crossing = spans & ((cross > 0) == (y2 > y1)) & (cross != 0)
    on_edge = (
        (cross == 0)
        & px.between(F.least(x1, x2), F.greatest(x1, x2))
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    tested = pairs.select("px", "py", "cy", key).join(edges, [key, "cy"]).groupBy("px", "py", key).agg(
        F.sum(crossing.cast("int")).alias("crossings"),
        F.max(on_edge).alias("touches"),
    )
    return tested.where((F.col("crossings") % 2 == 1) & ~F.col("touches")).select("px", "py", key)


def containing_records(
    coords: DataFrame, zones: DataFrame, key: str = "ordinal", cell_size: float = DEFAULT_CELL_SIZE
) -> DataFrame:
    """(px, py, key) for each distinct finite point of ``coords`` and each record strictly containing it."""
    finite = ~F.isnan("px") & ~F.isnan("py") & F.col("px").isNotNull() & F.col("py").isNotNull()
    pts = (
        coords.where(finite)
        .select("px", "py")
        .distinct()
        .withColumn("cx", _cell(F.col("px"), cell_size))
        .withColumn("cy", _cell(F.col("py"), cell_size))
    )
    edges = broadcast_if_small(banded_edges(zones, cell_size, key), MAX_BROADCAST_ROWS)
    cells = zone_cells(zones, edges, cell_size, key)
    # The boxes hold all these cells and are far quicker to count.
    if box_cells(zones, cell_size, key).limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        cells = F.broadcast(cells)
    candidates = pts.join(cells, ["cx", "cy"])
    return candidates.where("whole").select("px", "py", key).union(crossing_test(candidates.where("NOT whole"), edges, key))


def join_on_coordinates(points: DataFrame, found: DataFrame, x: str = "XCoord", y: str = "YCoord") -> DataFrame:
    """Joins per-coordinate results (px, py, ...) back to the point rows."""
    cond = (F.col(x) == F.col("px")) & (F.col(y) == F.col("py"))
    return points.join(found, cond).drop("px", "py")


def points_in_polygons(
    points: DataFrame,
    zones: DataFrame,
    x: str = "XCoord",
    y: str = "YCoord",
    key: str = "ordinal",
    cell_size: float = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Pairs every point row with each zone record that strictly contains it.

    Returns the point rows joined with ``key`` (one row per containing record; points
    in no record, on a boundary or in a hole are absent). The result does not depend
    on ``cell_size``, which only trades key-table size against pairs per point.
    """
    coords = points.select(F.col(x).alias("px"), F.col(y).alias("py"))
    found = containing_records(coords, zones, key, cell_size)
    return join_on_coordinates(points, found, x, y)
