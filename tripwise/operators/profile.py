"""Profiling of raw or typed trips: counts, audits, histograms, tails and quantiles.

Histograms are one partial-plus-final aggregate each. Tail shares and distributions
read a histogram, never the trips again, so the trips are scanned once however many
thresholds are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.functions.labels import payment_label
from tripwise.functions.measures import PICKUP, ride_minutes, whole_bucket


TIP_SUBSETS = ("non_negative", "null", "non_zero", "above_ten")


def filter_tips(df: DataFrame, kind: str) -> DataFrame:
    """Rows of one tip subset: non_negative, null, non_zero (negatives included) or above_ten."""
    tip = F.col("tip_amount")
    conditions = {"non_negative": tip >= 0, "null": tip.isNull(), "non_zero": tip != 0, "above_ten": tip > 10}
    return df.where(conditions[kind])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drops result rows holding any null or NaN."""
    return df.dropna(how="any")


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def file_month_audit(trips: DataFrame) -> DataFrame:
    """Rows per (delivery month, pickup year, pickup month); a null pickup is its own group."""
    return trips.groupBy(
        "file_month",
        F.year(PICKUP).alias("pickup_year"),
        F.month(PICKUP).alias("pickup_month"),
    ).count()


def first_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in the given order.

    Spark plans ``row_number() <= n`` with a partial group limit before the shuffle, so
    each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def first_months_per_file(audit: DataFrame, n: int = 35) -> DataFrame:
    """The first ``n`` audit rows of each delivery month by pickup year and month, nulls first."""
    order = [F.col("pickup_year").asc_nulls_first(), F.col("pickup_month").asc_nulls_first()]
    return first_per_group(audit, "file_month", order, n)


def trips_per_year(trips: DataFrame) -> DataFrame:
    """Rows per calendar year of pickup."""
    return trips.groupBy(F.year(PICKUP).alias("pickup_year")).count()


def first_years_with_total(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest pickup years with their counts and the overall row total.

    The total is summed from the per-year counts, which stay tiny, so the trips are
    scanned once.
    """
    per_year = trips_per_year(trips)
    total = F.sum("count").over(Window.partitionBy())
    return (
        per_year.withColumn("total_rows", total)
        .orderBy(F.col("pickup_year").asc_nulls_first())
        .limit(n)
    )


def histogram(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Row counts per whole-number bucket of ``value``; null is its own bucket."""
    return df.groupBy(whole_bucket(value).alias(name)).count()


def distance_histogram(trips: DataFrame) -> DataFrame:
    """Rows per whole mile of distance."""
    return histogram(trips, F.col("trip_distance"), "trip_distance")


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Rows per whole minute of duration, negatives included."""
    return histogram(trips, ride_minutes(), "delta_min")


def tip_histogram(trips: DataFrame) -> DataFrame:
    """Rows per whole dollar of tip."""
    return histogram(trips, F.col("tip_amount"), "tip_amount")


def all_histograms(trips: DataFrame) -> DataFrame:
    """Distance, duration and tip histograms from a single scan, as (measure, bucket, count).

    Each row is expanded into three (measure, bucket) pairs before one aggregate, which
    combines map-side, so only distinct buckets per task cross the shuffle.
    """
    pairs = F.array(
        F.struct(F.lit("trip_distance").alias("measure"), whole_bucket("trip_distance").alias("bucket")),
        F.struct(F.lit("delta_min").alias("measure"), whole_bucket(ride_minutes()).alias("bucket")),
        F.struct(F.lit("tip_amount").alias("measure"), whole_bucket("tip_amount").alias("bucket")),
    )
    return trips.select(F.inline(pairs)).groupBy("measure", "bucket").count()


def tail_shares(hist: DataFrame, bucket: str, thresholds: Sequence[int], decimals: int = 3) -> DataFrame:
    """Percent of all rows whose bucket is strictly above each threshold.

    The denominator counts every row of the histogram, null and negative buckets
    included. Percentages are rounded half to even.
    """
    t = F.explode(F.array(*[F.lit(int(x)) for x in thresholds])).alias("threshold")
    expanded = hist.select(bucket, "count", t)
    return expanded.groupBy("threshold").agg(
        F.bround(
            F.sum(F.when(F.col(bucket) > F.col("threshold"), F.col("count")).otherwise(0)) * 100.0
            / F.sum("count"),
            decimals,
        ).alias("pct")
    )


def distribution(hist: DataFrame, bucket: str, lo: float, hi: float) -> DataFrame:
    """Each bucket in [lo, hi] as a percent of all rows, out-of-range and null included.

    The histogram is small (one row per distinct bucket), so a global window is safe.
    """
    total = F.sum("count").over(Window.partitionBy())
    with_pct = hist.select(bucket, (F.col("count") * 100.0 / total).alias("pct"))
    return with_pct.where(F.col(bucket).between(lo, hi))


def tip_quality(trips: DataFrame) -> DataFrame:
    """Rows with non-negative, negative and missing tips, and the rows that are not non-negative."""
    tip = F.col("tip_amount")
    return trips.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(tip >= 0).alias("non_negative"),
        F.count_if(tip < 0).alias("negative"),
        F.count_if(tip.isNull()).alias("null_count"),
    ).withColumn("negative_or_null", F.col("total") - F.col("non_negative"))


def payment_counts(trips: DataFrame) -> DataFrame:
    """Rows per payment code with the code's label."""
    return trips.groupBy("payment_type").count().select(
        "payment_type", payment_label("payment_type").alias("payment_label"), "count"
    )


def tipped_payment_counts(trips: DataFrame) -> DataFrame:
    """Payment counts over rows with a non-null, non-zero tip (negatives included)."""
    return payment_counts(trips.where(F.col("tip_amount") != 0))


def value_quantiles(df: DataFrame, value: str, probabilities: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles per group: columns ``by``, ``n`` and the array ``q``.

    A quantile is the smallest value whose rank reaches ``ceil(p * n)``. Rows are counted per
    distinct value first, summed within tasks, and only those counts are ordered. Tips in
    cents and durations in seconds have few distinct values however many rides there are.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_count"))
    group = Window.partitionBy(*by)
    rank = F.sum("_count").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"_rank": rank, "_n": F.sum("_count").over(group)})
    reached = [F.min(F.when(F.col("_rank") >= F.ceil(F.col("_n") * float(p)), F.col(value))) for p in probabilities]
    return ranked.groupBy(*by).agg(F.max("_n").alias("n"), F.array(*reached).alias("q"))


def large_tip_quartiles(trips: DataFrame, above: float = 10.0) -> DataFrame:
    """Quartiles of tips above ``above`` dollars; null without such tips."""
    q = value_quantiles(trips.where(F.col("tip_amount") > above), "tip_amount", (0.25, 0.5, 0.75))
    return q.select(*(F.col("q")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))))


def duration_percentiles(trips: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Percentiles of unrounded ride minutes, one row per probability."""
    q = value_quantiles(trips.select(ride_minutes().alias("m")), "m", probabilities)
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("q").alias("minutes"))))


def repeated_rows(trips: DataFrame) -> DataFrame:
    """Per delivery month: rows, distinct rows (null equals null) and repeats.

    Exact duplicates are found with one aggregate over all columns. The rows are dealt out
    by all columns first: nearly every row is a group of its own, so counting within each
    input split would hold the whole split in memory and save next to nothing.
    """
    cols = [c for c in trips.columns]
    per_row = trips.repartition(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("file_month").agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def yearly_tip_profile(tips: DataFrame) -> DataFrame:
    """Per year: rows, null tips, non-zero tips (negatives included) and their means.

    ``tips`` has columns ``year`` and ``tip``; every source is unioned before this one
    aggregate, so each source is scanned once.
    """
    tip = F.col("tip")
    return tips.groupBy("year").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(tip.isNull()).alias("null_count"),
        F.count_if(tip != 0).alias("non_zero_count"),
        F.avg(F.when(tip != 0, tip)).alias("non_zero_tip_avg"),
        F.avg(tip).alias("tip_avg"),
    )


def tipped_share_by_year(profile: DataFrame) -> DataFrame:
    """Percent of a year's rows with a non-zero tip, from the yearly profile."""
    return profile.select("year", (F.col("non_zero_count") * 100.0 / F.col("total")).alias("tipped_pct"))
