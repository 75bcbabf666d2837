"""Streaming jobs over the trip deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips, cleaning_loss
from tripwise.operators.flows import od_cells
from tripwise.operators.tipping import known_label
from tripwise.operators.traffic import hourly_tip_and_speed
from tripwise.operators.trips import attach_label
from tripwise.plans.cleaning import CLEANING_LOSS_BY_MONTH_SQL
from tripwise.plans.common import CLEANED_TRIPS_SQL, exists
from tripwise.plans.zones import zone_lookup
from tripwise.plans.flows import OD_HOURLY_FLOWS_SQL
from tripwise.plans.ingest import CAST_TEXT_TRIPS_SQL
from tripwise.plans.tipping import TIP_BY_LAND_USE_SQL
from tripwise.plans.traffic import HOURLY_TIP_AND_SPEED_SQL
from tripwise.schema import TEXT_HEADER, TRIP_RECORD_SCHEMA, TYPED_TEXT_SCHEMA
from tripwise.sources import text_delivery as text
from tripwise.sources.tables import TRIP_LINES, TRIP_RECORDS, stream_table
from tripwise.sources.workspace import work_folder


def _append_files(rows: DataFrame, out: str, partition: str | None = None) -> None:
    """Appends each batch to a Parquet folder; the sink's log makes every batch land once."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
    if partition:
        writer = writer.partitionBy(partition)
    writer.trigger(availableNow=True).start(f"{out}/data").awaitTermination()


def _complete_table(agg: DataFrame, out: str) -> DataFrame:
    """Runs a streaming aggregate; after each batch the whole updated result replaces the stored table.

    The running state lives in the checkpoint; the stored table is rewritten per batch,
    so re-running a batch after a failure writes the same content again.
    """
    result = f"{out}/result"

    def store(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    (
        agg.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return _stored(agg.sparkSession, result, agg.schema, marker="_SUCCESS")


def _stored(spark: SparkSession, path: str, schema: T.StructType, marker: str = "") -> DataFrame:
    """The stored result, or an empty frame with its schema when no batch has run yet.

    ``marker`` names a small entry inside ``path`` whose presence proves a batch was written,
    so a large output folder is not listed just to test for it.
    """
    if not exists(spark, f"{path}/{marker}" if marker else path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_clean_months(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Cleans trip rows as delivery files arrive and appends them to a store by delivery month."""
    out = out or work_folder(spark, "stream_clean_months", root)
    source = stream_table(spark, root, TRIP_RECORDS, max_files_per_trigger)
    _append_files(clean_trips(source, rules), out, "file_month")
    return _stored(spark, f"{out}/data", TRIP_RECORD_SCHEMA, marker="_spark_metadata")


def stream_text_lines_ingest(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parses and types CSV text lines as they arrive.

    Lines of one file may arrive in different batches, so header copies are
    recognised by the known header text rather than by each file's first line.
    """
    out = out or work_folder(spark, "stream_text_lines_ingest", root)
    source = stream_table(spark, root, TRIP_LINES, max_files_per_trigger)
    typed = text.typed_fields(text.data_lines(source, header=TEXT_HEADER))
    _append_files(typed, out)
    return _stored(spark, f"{out}/data", TYPED_TEXT_SCHEMA, marker="_spark_metadata")


def stream_hourly_tip_speed(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps the hourly mean tip and mean speed of cleaned trips up to date."""
    out = out or work_folder(spark, "stream_hourly_tip_speed", root)
    source = clean_trips(stream_table(spark, root, TRIP_RECORDS, max_files_per_trigger))
    return _complete_table(hourly_tip_and_speed(source), out)


def stream_od_flows(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps hourly origin-destination counts and mean tips up to date."""
    out = out or work_folder(spark, "stream_od_flows", root)
    source = clean_trips(stream_table(spark, root, TRIP_RECORDS, max_files_per_trigger))
    return _complete_table(od_cells(source), out)


def stream_cleaning_loss(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps per-month cleaning losses up to date."""
    out = out or work_folder(spark, "stream_cleaning_loss", root)
    source = stream_table(spark, root, TRIP_RECORDS, max_files_per_trigger)
    return _complete_table(cleaning_loss(source), out)


def stream_tip_by_land_use(
    spark: SparkSession, root: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps the mean tip per pickup land-use label up to date, against the stored zone lookup."""
    out = out or work_folder(spark, "stream_tip_by_land_use", root)
    lookup = zone_lookup(spark, root)
    source = clean_trips(stream_table(spark, root, TRIP_RECORDS, max_files_per_trigger))
    labelled = attach_label(source, lookup).where(known_label())
    agg = labelled.groupBy("Zone").agg(F.avg("tip_amount").alias("tip_amount"))
    return _complete_table(agg, out)


# Oracle SQL (DuckDB dialect) for the final result after all input arrived.
STREAM_CLEAN_MONTHS_SQL = CLEANED_TRIPS_SQL
STREAM_TEXT_LINES_INGEST_SQL = CAST_TEXT_TRIPS_SQL
STREAM_HOURLY_TIP_SPEED_SQL = HOURLY_TIP_AND_SPEED_SQL
STREAM_OD_FLOWS_SQL = OD_HOURLY_FLOWS_SQL
STREAM_CLEANING_LOSS_SQL = CLEANING_LOSS_BY_MONTH_SQL
STREAM_TIP_BY_LAND_USE_SQL = TIP_BY_LAND_USE_SQL
