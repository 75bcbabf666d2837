"""Compares tips between groups of rides that are alike in everything else.

Every comparison first adds up the trips per class of alike ones and then works on these
sums, so the trips are shuffled as partial sums only and are never joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.measures import DROPOFF, PICKUP, hour_of_day, whole_bucket
from tripwise.operators.tipping import UNKNOWN, known_label

# Zone ids that stand for an unknown place.
UNKNOWN_PLACES = (264, 265)


def _mean(total: Column | str, count: Column | str) -> Column:
    return F.try_divide(F.sum(total), F.sum(count))


def tips_like_for_like(labelled: DataFrame) -> DataFrame:
    """Mean tip per known ``Zone`` beside the mean tip of alike trips from all zones.

    Trips are alike when they agree in pickup hour, whole miles and payment type. ``ratio`` is
    above 1 where an area's riders tip more than its hours, distances and payments explain.
    """
    alike = ["hour", "miles", "payment_type"]
    classes = labelled.where(known_label()).groupBy(
        "Zone", hour_of_day().alias("hour"), whole_bucket("trip_distance").alias("miles"), "payment_type"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("tip_amount").alias("tips"))
    everywhere = Window.partitionBy(*alike)
    expected = F.sum("tips").over(everywhere) / F.sum("n").over(everywhere)
    found = classes.withColumn("expected", expected * F.col("n")).groupBy("Zone").agg(
        F.sum("n").alias("trips"), _mean("tips", "n").alias("tip_avg"), _mean("expected", "n").alias("expected_tip")
    )
    return found.withColumn("ratio", F.try_divide("tip_avg", "expected_tip"))


def tips_by_route_pace(trips: DataFrame) -> DataFrame:
    """Tips of rides that took longer than usual for their route, less long, or just as long.

    A route's usual duration is the exact median over its trips. It is read from the counts per
    duration, so the busiest route is a list of distinct durations and not of trips.
    """
    seconds = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    known = [F.col(c).isNotNull() & ~F.col(c).isin(*UNKNOWN_PLACES) for c in ("PULocationID", "DOLocationID")]
    paid = F.col("fare_amount") > 0
    classes = trips.where(known[0] & known[1] & (seconds > 0)).groupBy("PULocationID", "DOLocationID", seconds.alias("seconds")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tip_amount").alias("tips"),
        F.sum(F.when(paid, F.col("tip_amount"))).alias("paid_tips"), F.sum(F.when(paid, F.col("fare_amount"))).alias("fares"),
    )
    route = Window.partitionBy("PULocationID", "DOLocationID")
    upto = F.sum("n").over(route.orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0))
    ranked = classes.withColumns({"upto": upto, "all": F.sum("n").over(route)})
    # The two middle trips; with an odd number they are one.
    middle = [F.min(F.when(F.col("upto") * 2 >= F.col("all") + extra, F.col("seconds"))).over(route) for extra in (0, 1)]
    ranked = ranked.withColumn("usual", (middle[0] + middle[1]) / 2)
    pace = F.when(F.col("seconds") > F.col("usual"), "slower").when(F.col("seconds") < F.col("usual"), "faster").otherwise("usual")
    return ranked.groupBy(pace.alias("pace")).agg(
        F.sum("n").alias("trips"), _mean("tips", "n").alias("tip_avg"), _mean("paid_tips", "fares").alias("tip_rate")
    )


def label_periods(lookups: DataFrame, release: str = "file_year") -> DataFrame:
    """Rows ``(LocationID, Zone, first_year, last_year, newest)``: the years in which a zone counts as what.

    Releases in which a zone is unknown are passed over. The first label also covers all years
    before it, and the last one all years after it.
    """
    zone = Window.partitionBy("LocationID").orderBy(release)
    every = zone.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return lookups.where(F.col("Zone") != UNKNOWN).select(
        "LocationID", "Zone", F.when(F.lag(release).over(zone).isNotNull(), F.col(release)).alias("first_year"),
        (F.lead(release).over(zone) - 1).alias("last_year"), F.last("Zone").over(every).alias("newest"),
    )


def tip_by_label_of_the_time(trips: DataFrame, periods: DataFrame) -> DataFrame:
    """Mean tip per label that the pickup zone had in the ride's year, and how many rides have another one today.

    ``periods`` must already be marked for broadcast, so no trip is shuffled for its label.
    """
    rides = trips.select("PULocationID", F.year(PICKUP).alias("year"), "tip_amount").groupBy("PULocationID", "year").agg(
        F.count(F.lit(1)).alias("n"), F.sum("tip_amount").alias("tips")
    )
    year = F.col("year")
    then = (F.coalesce(year >= F.col("first_year"), F.lit(True))) & (F.coalesce(year <= F.col("last_year"), F.lit(True)))
    labelled = rides.join(periods, (F.col("PULocationID") == F.col("LocationID")) & then)
    return labelled.groupBy("Zone").agg(
        F.sum("n").alias("trips"), _mean("tips", "n").alias("tip_amount"),
        F.sum(F.when(F.col("Zone") != F.col("newest"), F.col("n")).otherwise(0)).alias("relabelled"),
    )
