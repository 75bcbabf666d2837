"""File listings, taken without reading any file's content."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and change time of the file at ``path``, or of all files below it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    # Without the content column Spark answers from the listing alone.
    return reader.load(path).select("path", "length", "modificationTime")


def file_paths(spark: SparkSession, path: str) -> list[str]:
    """Paths of all files below ``path``, sorted; none if nothing is there."""
    try:
        return sorted(row["path"] for row in list_files(spark, path).select("path").collect())
    except AnalysisException:
        return []
