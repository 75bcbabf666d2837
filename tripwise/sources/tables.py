"""Raw table readers.

Every table lives under one root folder as ``<root>/<name>.parquet``, which may be a
single file or a folder of files (for trips, ideally partitioned by ``file_month`` so
month filters prune whole folders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_RECORDS = "trip_records"
TRIP_LINES = "trip_lines"
LEGACY_TRIPS = "legacy_trips"
TAXI_ZONES = "taxi_zones"
BUILDING_LOTS = "building_lots"
LOT_RELEASES = "lot_releases"
REDELIVERED_LINES = "redelivered_lines"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table: every new file under its path becomes input.

    The schema is taken from the batch footers once, as file streams need a fixed
    schema. A table stored as a single file is streamed from its parent folder with a
    file-name filter, since a file stream watches folders.
    """
    batch = read_table(spark, root, name)
    path = table_path(root, name)
    reader = spark.readStream.format("parquet").schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").load(root)
    return reader.load(path)
