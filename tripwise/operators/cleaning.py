"""The cleaning rules for trip rows and the reports built on them.

A row is kept when its tip lies in [0, 100] dollars, its distance in [0, 85] miles,
and both pickup and drop-off fall in the window from one month before its delivery
month to the end of the month after it (three calendar months, end excluded). A null
in any of these fails. Zero, negative and very long durations are kept unless a
``max_minutes`` bound is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.functions.measures import DROPOFF, PICKUP, ride_minutes


@dataclass(frozen=True)
class CleaningRules:
    tip_min: float = 0.0
    tip_max: float = 100.0
    distance_min: float = 0.0
    distance_max: float = 85.0
    months_before: int = 1
    months_after: int = 1
    max_minutes: float | None = None


DEFAULT_RULES = CleaningRules()


def month_window(file_month: str | Column = "file_month", before: int = 1, after: int = 1) -> tuple[Column, Column]:
    """Inclusive start and exclusive end of the accepted window around a delivery month."""
    fm = F.col(file_month) if isinstance(file_month, str) else file_month
    lo = F.add_months(fm, -before).cast("timestamp_ntz")
    hi = F.add_months(fm, after + 1).cast("timestamp_ntz")
    return lo, hi


def in_window(ts: str | Column, rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when ``ts`` lies in the accepted window of its row's delivery month; null fails."""
    t = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = month_window("file_month", rules.months_before, rules.months_after)
    return F.coalesce((t >= lo) & (t < hi), F.lit(False))


def tip_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when the tip lies in the accepted range; null fails."""
    return F.coalesce(F.col("tip_amount").between(rules.tip_min, rules.tip_max), F.lit(False))


def distance_ok(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """True when the distance lies in the accepted range; null fails."""
    return F.coalesce(F.col("trip_distance").between(rules.distance_min, rules.distance_max), F.lit(False))


def rule_checks(rules: CleaningRules = DEFAULT_RULES) -> list[tuple[str, Column]]:
    """The rules in reporting order, each as (name, passes)."""
    checks = [
        ("tip", tip_ok(rules)),
        ("distance", distance_ok(rules)),
        ("pickup", in_window(PICKUP, rules)),
        ("dropoff", in_window(DROPOFF, rules)),
    ]
    if rules.max_minutes is not None:
        checks.append(("duration", F.coalesce(ride_minutes().between(0, rules.max_minutes), F.lit(False))))
    return checks


def keep_condition(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """One conjunctive predicate; the tip and distance ranges reach the Parquet scan."""
    cond = (
        F.col("tip_amount").between(rules.tip_min, rules.tip_max)
        & F.col("trip_distance").between(rules.distance_min, rules.distance_max)
    )
    for ts in (PICKUP, DROPOFF):
        lo, hi = month_window("file_month", rules.months_before, rules.months_after)
        cond = cond & (F.col(ts) >= lo) & (F.col(ts) < hi)
    if rules.max_minutes is not None:
        cond = cond & ride_minutes().between(0, rules.max_minutes)
    return cond


def clean_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows passing every rule, columns unchanged, repeats kept. Idempotent."""
    return trips.where(keep_condition(rules))


def reject_reason(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Name of the first rule a row breaks, or null when it passes them all."""
    out = None
    for name, ok in rule_checks(rules):
        out = F.when(~ok, F.lit(name)) if out is None else out.when(~ok, F.lit(name))
    return out


def rejected_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Rows failing cleaning, tagged with ``reject_reason``, the first rule broken."""
    return trips.withColumn("reject_reason", reject_reason(rules)).where(F.col("reject_reason").isNotNull())


def cleaning_loss(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per delivery month: rows, rows kept, and rows failing each rule (a row may fail several)."""
    checks = rule_checks(rules)
    all_ok = F.lit(True)
    for _, ok in checks:
        all_ok = all_ok & ok
    aggs = [F.count(F.lit(1)).alias("total"), F.count_if(all_ok).alias("kept")]
    aggs += [F.count_if(~ok).alias(f"bad_{name}") for name, ok in checks]
    return trips.groupBy("file_month").agg(*aggs)
