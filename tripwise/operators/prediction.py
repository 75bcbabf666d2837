"""Predicts tips from what is known of a ride before it is tipped.

The prediction is a mean tip of alike past rides. Rides are compared at several levels, from
all rides down to those with the same payment type, fare and pickup zone, and each level is
drawn towards the one above it as if that had been seen in a few more rides. So rare and
unseen combinations fall back smoothly, and nulls are values like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.joins import broadcast_if_small

# Fares from here on form one class, which bounds the number of classes.
HIGHEST_FARE = 150
LEVELS = (["payment"], ["payment", "fare"], ["payment", "fare", "zone"])


def ride_facts() -> dict[str, Column]:
    """The facts that a prediction uses: payment type, whole dollars of fare, and pickup zone."""
    fare = F.greatest(F.lit(-1), F.least(F.lit(HIGHEST_FARE), F.floor("fare_amount")))
    return {"payment": F.col("payment_type"), "fare": F.when(F.col("fare_amount").isNotNull(), fare), "zone": F.col("PULocationID")}


def learn_tips(training: DataFrame, prior_rides: float = 20.0) -> list[DataFrame]:
    """One table per level: the facts it looks at and the mean ``tip`` expected for them.

    All levels are summed from one pass over the trips.
    """
    finest = training.groupBy(*[value.alias(name) for name, value in ride_facts().items()]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("tip_amount").alias("tips")
    )
    levels = [finest.agg(F.try_divide(F.sum("tips"), F.sum("n")).alias("tip"))]
    for keys in LEVELS:
        sums = finest.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("tips").alias("tips"))
        tip = (F.col("tips") + prior_rides * F.col("above")) / (F.col("n") + prior_rides)
        levels.append(_joined(sums, levels[-1], keys[:-1], "above").select(*keys, tip.alias("tip")))
    return levels


def _joined(rows: DataFrame, level: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Adds a level's expected tip to rows with the same facts, null being equal to null."""
    level = level.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("tip").alias(name))
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(broadcast_if_small(level) if keys else F.broadcast(level), same, "left").drop(*[f"_{k}" for k in keys])


def predict_tips(rides: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Adds ``predicted`` to rides, from the finest level that knows their facts, and ``baseline``, the mean of all past tips."""
    rows = rides.withColumns(ride_facts())
    names = [f"level_{i}" for i in range(len(levels))]
    for name, level, keys in zip(names, levels, ([], *LEVELS), strict=True):
        rows = _joined(rows, level, keys, name)
    predicted = F.coalesce(*reversed(names))
    return rows.withColumns({"predicted": predicted, "baseline": F.col(names[0])}).drop("payment", "fare", "zone", *names)


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """Per delivery month: trips, mean tip, mean prediction, and the errors of the prediction and of the baseline."""

    def error(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("tip_amount") - F.col(column), 2)))

    return predicted.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("tip_amount").alias("tip_avg"), F.avg("predicted").alias("predicted_avg"),
        error("predicted").alias("model_error"), error("baseline").alias("baseline_error"),
    )
