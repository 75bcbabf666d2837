"""Sinks: monthly Parquet stores, reports and single-file CSV exports."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwise.sources.listing import file_paths


def write_monthly(df: DataFrame, out: str, months: list[str] | None = None, partition: str = "file_month") -> None:
    """Stores rows in one folder per month, replacing the given ``months``, or all of them.

    Dynamic partition overwrite makes a rerun of a month idempotent: its folder is
    swapped at commit, other months are left alone, and a failed job leaves nothing.
    The rebalance hint groups rows by month before writing, so each task writes few
    files; adaptive execution splits a month that holds a large share of the rows into
    several tasks instead of sending it all to one.

    A replaced month for which ``df`` has no rows ends up empty. Such months are told by
    their old files, which a month with new rows no longer has, so ``df`` is computed once.
    """
    spark = df.sparkSession
    # An empty list of months replaces nothing beyond the months that ``df`` has rows of.
    before = set(file_paths(spark, out)) if months is None or months else set()
    (
        df.hint("rebalance", partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(out)
    )
    left = before.intersection(file_paths(spark, out)) if before else set()
    folders = {match[1] for path in left if (match := re.search(f"/{partition}=([^/]+)/[^/]+$", path))}
    for gone in sorted(folders if months is None else folders.intersection(map(str, months))):
        spark.createDataFrame([], df.drop(partition).schema).write.mode("overwrite").parquet(f"{out}/{partition}={gone}")


def read_monthly(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """Reads a monthly store back with the given schema and column order."""
    return spark.read.schema(schema).parquet(out).select(*schema.fieldNames())


def write_table(df: DataFrame, out: str) -> None:
    """Overwrites ``out`` with ``df`` as Parquet."""
    df.write.mode("overwrite").parquet(out)


def write_report(df: DataFrame, out: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Saves a small result as delimited text with a header, in one file."""
    df.repartition(1).write.mode(mode).option("header", True).option("sep", sep).csv(out)


def read_report(spark: SparkSession, out: str, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """Reads a delimited report back with the given schema.

    Reports saved with a row-number column have a first column without a name, which is dropped.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if header and reader.csv(out).columns[:1] == ["_c0"]:
        index = T.StructField("_row", T.StringType())
        return reader.schema(T.StructType([index, *schema.fields])).csv(out).drop("_row")
    return reader.schema(schema).csv(out)


def write_single_csv(df: DataFrame, out: str) -> None:
    """Overwrites ``out`` with one headerless CSV file.

    ``repartition(1)`` adds a shuffle after the aggregate instead of ``coalesce(1)``,
    which would pull the aggregate itself into one task.
    """
    df.repartition(1).write.mode("overwrite").option("header", False).csv(out)
