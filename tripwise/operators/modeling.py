"""Correlation and least-squares fit of the tip on ride factors.

Both are single-pass aggregates of co-moments (Spark merges them with numerically
stable updates), followed by a few arithmetic expressions on one row; nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(y: str, x: str) -> Column:
    """Pearson correlation; null when either variance is zero or fewer than two pairs."""
    return F.try_divide(F.covar_samp(y, x), F.stddev_samp(y) * F.stddev_samp(x))


def correlations(df: DataFrame, target: str, factors: list[str]) -> DataFrame:
    """One row per factor: factor, pairs (rows), correlation with ``target``."""
    aggs = [F.count(F.lit(1)).alias("pairs")] + [pearson(target, f).alias(f) for f in factors]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("correlation")) for f in factors])
    return one.select("pairs", F.inline(rows)).select("factor", "pairs", "correlation")


def least_squares_two(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Ordinary least squares of ``y`` on an intercept, ``x1`` and ``x2``.

    Solves the centred normal equations from population co-moments (Cramer's rule);
    one row per term: intercept, x1, x2.
    """
    m = df.agg(
        F.avg(y).alias("my"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.var_pop(x1).alias("v11"), F.var_pop(x2).alias("v22"), F.covar_pop(x1, x2).alias("v12"),
        F.covar_pop(x1, y).alias("c1"), F.covar_pop(x2, y).alias("c2"),
    )
    det = F.col("v11") * F.col("v22") - F.col("v12") * F.col("v12")
    b1 = F.try_divide(F.col("c1") * F.col("v22") - F.col("c2") * F.col("v12"), det)
    b2 = F.try_divide(F.col("c2") * F.col("v11") - F.col("c1") * F.col("v12"), det)
    coef = m.select(b1.alias("b1"), b2.alias("b2"), "my", "m1", "m2")
    b0 = F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")
    rows = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("coefficient")),
        F.struct(F.lit(x1).alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit(x2).alias("term"), F.col("b2").alias("coefficient")),
    )
    return coef.select(F.inline(rows))
