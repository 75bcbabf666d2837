"""Cleaning jobs: the cleaned monthly store, the quarantine, losses and incremental loads."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips, cleaning_loss, rejected_trips
from tripwise.plans.common import CLEANED_TRIPS_SQL, trips
from tripwise.schema import TRIP_RECORD_SCHEMA
from tripwise.sources.sinks import read_monthly, write_monthly
from tripwise.sources.workspace import new_folder, work_folder

QUARANTINE_SCHEMA = T.StructType(list(TRIP_RECORD_SCHEMA.fields) + [T.StructField("reject_reason", T.StringType())])


def _months(df: DataFrame, months: list[str] | None) -> DataFrame:
    if months is None:
        return df
    return df.where(F.col("file_month").isin([F.lit(m).cast("date") for m in months]))


def clean_trip_months(
    spark: SparkSession, root: str, out: str | None = None, months: list[str] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Cleans the typed trips and stores each delivery month as its own folder.

    Rerunning (all months or the ones listed) replaces just those months.
    """
    out = out or new_folder(spark, "clean_trip_months", root)
    write_monthly(clean_trips(_months(trips(spark, root), months), rules), out, months)
    return read_monthly(spark, out, TRIP_RECORD_SCHEMA)


def trip_rejection_quarantine(
    spark: SparkSession, root: str, out: str | None = None, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Stores the rows cleaning removes, each tagged with the first rule broken, apart from the cleaned store."""
    out = out or new_folder(spark, "trip_rejection_quarantine", root)
    write_monthly(rejected_trips(trips(spark, root), rules), out)
    return read_monthly(spark, out, QUARANTINE_SCHEMA)


def cleaning_loss_by_month(spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Per delivery month: rows, rows kept and rows failing each rule."""
    return cleaning_loss(trips(spark, root), rules)


def _month_folder(store: str, month) -> str:
    return f"{store}/file_month={month.isoformat()}"


# Table inside the incremental store with one row per finished load of a month. Readers of the
# store pass over it, since its name starts with an underscore.
FINISHED = "_finished"
FINISHED_SCHEMA = "file_month date, delivered string, finished_at timestamp"


def delivered_content(rows: DataFrame) -> DataFrame:
    """Rows ``(file_month, delivered)``: the number of rows and a sum of hashes of all their values.

    Equal rows in any order give the same text; a changed, added or missing row gives another.
    """
    # A hash skips nulls, so it also takes where they stand.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])
    total = F.sum(F.xxhash64(nulls, *rows.columns).cast("decimal(38,0)"))
    content = F.concat_ws(":", F.count(F.lit(1)).cast("string"), total.cast("string"))
    return rows.groupBy("file_month").agg(content.alias("delivered"))


def _finished_loads(spark: SparkSession, store: str) -> dict:
    """What each month's delivery held when its load was last finished; none without a store."""
    try:
        finished = spark.read.schema(FINISHED_SCHEMA).parquet(f"{store}/{FINISHED}")
    except AnalysisException:
        return {}
    return dict(finished.groupBy("file_month").agg(F.max_by("delivered", "finished_at")).collect())


def incremental_month_load(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    stop_after: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Fills a cleaned store one delivery month at a time, in ascending order.

    Each month is written whole into its own folder and then recorded as finished, with a
    fingerprint of its delivery. After a stop, finished months are skipped and an unfinished
    one is written again from scratch, so the store never holds a row twice. A month whose
    delivery changed in any value is loaded again, and a month without a clean row is finished
    too. ``stop_after`` ends the run after that many months were loaded, as a planned stop.
    Returns the store's content.
    """
    store = out or work_folder(spark, "incremental_month_load", root)
    source = trips(spark, root)
    # One value per delivery month: the loop itself is the schedule, so the list is driver-side.
    months = sorted(tuple(r) for r in delivered_content(source).collect())
    finished = _finished_loads(spark, store)
    waiting = [(month, delivered) for month, delivered in months if finished.get(month) != delivered]
    for month, delivered in waiting[:stop_after]:
        rows = clean_trips(source.where(F.col("file_month") == F.lit(month)), rules).drop("file_month")
        rows.write.mode("overwrite").parquet(_month_folder(store, month))
        done = spark.range(1).select(
            F.lit(month).alias("file_month"), F.lit(delivered).alias("delivered"), F.current_timestamp().alias("finished_at")
        )
        done.write.mode("append").parquet(f"{store}/{FINISHED}")
    if not months:
        return spark.createDataFrame([], TRIP_RECORD_SCHEMA)
    return read_monthly(spark, store, TRIP_RECORD_SCHEMA)


# Oracle SQL (DuckDB dialect) stating what each job returns; the tests compare.

CLEAN_TRIP_MONTHS_SQL = CLEANED_TRIPS_SQL
INCREMENTAL_MONTH_LOAD_SQL = CLEANED_TRIPS_SQL

_WINDOW_OK_SQL = "({ts} >= file_month - INTERVAL 1 MONTH AND {ts} < file_month + INTERVAL 2 MONTH)"
_PICKUP_OK = _WINDOW_OK_SQL.format(ts="tpep_pickup_datetime")
_DROPOFF_OK = _WINDOW_OK_SQL.format(ts="tpep_dropoff_datetime")

TRIP_REJECTION_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT coalesce(tip_amount BETWEEN 0 AND 100, false) THEN 'tip'
    WHEN NOT coalesce(trip_distance BETWEEN 0 AND 85, false) THEN 'distance'
    WHEN NOT coalesce({_PICKUP_OK}, false) THEN 'pickup'
    WHEN NOT coalesce({_DROPOFF_OK}, false) THEN 'dropoff' END AS reject_reason
  FROM trip_records)
WHERE reject_reason IS NOT NULL"""

CLEANING_LOSS_BY_MONTH_SQL = f"""
SELECT file_month, count(*) AS total,
  count_if(coalesce(tip_amount BETWEEN 0 AND 100, false) AND coalesce(trip_distance BETWEEN 0 AND 85, false)
           AND coalesce({_PICKUP_OK}, false) AND coalesce({_DROPOFF_OK}, false)) AS kept,
  count_if(NOT coalesce(tip_amount BETWEEN 0 AND 100, false)) AS bad_tip,
  count_if(NOT coalesce(trip_distance BETWEEN 0 AND 85, false)) AS bad_distance,
  count_if(NOT coalesce({_PICKUP_OK}, false)) AS bad_pickup,
  count_if(NOT coalesce({_DROPOFF_OK}, false)) AS bad_dropoff
FROM trip_records GROUP BY file_month"""
