"""Origin-destination flows of cleaned trips per hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.measures import hour_of_day


def od_cells(trips: DataFrame) -> DataFrame:
    """Ride count and mean tip per (pickup hour, origin, destination); null ids group together."""
    return trips.groupBy(hour_of_day().alias("pickup_hour"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("count"), F.avg("tip_amount").alias("avg_tip")
    )


def monthly_od_sums(trips: DataFrame) -> DataFrame:
    """Ride count and tip total per delivery month and (pickup hour, origin, destination).

    Unlike means, these can be added up over any choice of months.
    """
    return trips.groupBy("file_month", hour_of_day().alias("pickup_hour"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("count"), F.sum("tip_amount").alias("tip_total")
    )


def od_cells_of_months(sums: DataFrame) -> DataFrame:
    """The cells of ``od_cells`` from the sums of all their months."""
    return sums.groupBy("pickup_hour", "PULocationID", "DOLocationID").agg(
        F.sum("count").alias("count"), F.try_divide(F.sum("tip_total"), F.sum("count")).alias("avg_tip")
    )


def od_by_origin(cells: DataFrame, weighted: bool = False) -> DataFrame:
    """Rolls cells up to origins; cells with a null id are dropped.

    Unweighted, every cell mean weighs the same; weighted, each weighs its ride count.
    """
    kept = cells.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    if weighted:
        mean = F.sum(F.col("avg_tip") * F.col("count")) / F.sum("count")
    else:
        mean = F.avg("avg_tip")
    return kept.groupBy(F.col("PULocationID").alias("LocationID")).agg(
        F.sum("count").alias("count"), mean.alias("avg_tip")
    )


def attach_zone_shapes(cells: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner-joins cells to every zone record whose stored LocationID is the cell's origin.

    ``zones`` must already be marked for broadcast after a size check.
    """
    z = zones.select(F.col("LocationID").alias("_lid"), "ordinal", "zone_name", "borough", "rings")
    return cells.join(z, F.col("PULocationID") == F.col("_lid")).drop("_lid")


def land_use_flows(labelled: DataFrame) -> DataFrame:
    """Rides and mean tip per (hour, pickup label, drop-off label); null labels group together."""
    return labelled.groupBy(hour_of_day().alias("pickup_hour"), "pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("avg_tip")
    )


def destination_share(trips: DataFrame) -> DataFrame:
    """Trips per (hour, destination) and their share of the hour's trips.

    The per-hour total is a window over the aggregated rows, which number at most
    24 x (zones + 1).
    """
    per = trips.groupBy(hour_of_day().alias("pickup_hour"), "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("pickup_hour"))
    return per.select("pickup_hour", "DOLocationID", "trips", (F.col("trips") / total).alias("share"))


def top_routes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest (origin, destination) pairs per hour, ties to the smaller ids."""
    kept = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    per = kept.groupBy(hour_of_day().alias("pickup_hour"), "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("pickup_hour").orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    rank = F.col("rank").cast("int").alias("rank")
    return ranked.select("pickup_hour", rank, "PULocationID", "DOLocationID", "trips")


def approx_route_counts(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and an estimate of distinct (origin, destination) pairs per hour.

    Each hour keeps a HyperLogLog sketch of fixed size, so no hour's pairs are ever
    gathered in one place.
    """
    pair = F.when(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
        F.struct("PULocationID", "DOLocationID"),
    )
    return trips.groupBy(hour_of_day().alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("routes")
    )
