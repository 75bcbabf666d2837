"""Whole ingest of a ride archive as it lies on disk, CSV and columnar files of all years together."""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.text import FILE_MONTH_PATTERN
from tripwise.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from tripwise.operators.conform import cast_canonical
from tripwise.plans.ingest import LEGACY_COLUMNS, conform_legacy
from tripwise.schema import CONFORMED_SCHEMA, TRIP_COLUMNS
from tripwise.sources import text_delivery as text
from tripwise.sources.archive import SchemaGroup, joined_groups, schema_groups
from tripwise.sources.files import with_file_month
from tripwise.sources.listing import file_paths
from tripwise.sources.sinks import read_monthly, write_monthly, write_table

INVENTORY_SCHEMA = "year string, format string, column_name string, data_type string"
TEXT_COPY_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in TRIP_COLUMNS] + [T.StructField("file_month", T.DateType())]
)


def _year(path: str) -> str:
    found = re.search(FILE_MONTH_PATTERN, path)
    return found[1][:4] if found else ""


def conform_group(spark: SparkSession, group: SchemaGroup) -> DataFrame:
    """The files of one schema group in the canonical trip columns, their month taken from their path."""
    schema, paths = group
    rows = with_file_month(spark.read.schema(schema).parquet(*paths))
    old_names = {c.lower() for c in LEGACY_COLUMNS if c.startswith("Trip_P")}
    return conform_legacy(rows) if old_names & {c.lower() for c in schema.fieldNames()} else cast_canonical(rows)


def ingest_archive(
    spark: SparkSession, parquet_files: str, csv_files: str, out: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Makes one cleaned trip store of monthly files that each have columns and types of their own.

    ``parquet_files`` and ``csv_files`` are folders, files or patterns; the delivery month stands
    only in the paths. Under ``out`` the job stores ``columns`` (which columns and types each
    year's files have), ``text_months`` (a columnar copy of the CSV files, still as text) and
    ``trips`` (the cleaned rows by delivery month), which it returns. A rerun replaces them.
    """
    by_year = {year: schema_groups(spark, list(paths)) for year, paths in groupby(sorted(file_paths(spark, parquet_files), key=_year), _year)}
    columns = [(year, "parquet", f.name, f.dataType.simpleString()) for year, groups in by_year.items() for schema, _ in groups for f in schema.fields]
    lines, headers = text.read_csv_lines(spark, csv_files)
    names = headers.select(
        F.regexp_extract("file_name", FILE_MONTH_PATTERN, 1).substr(1, 4).alias("year"), F.lit("csv").alias("format"),
        F.explode(F.split("header", ",", -1)).alias("column_name"), F.lit("string").alias("data_type"),
    )
    write_table(spark.createDataFrame(columns, INVENTORY_SCHEMA).union(names.distinct()).coalesce(1), f"{out}/columns")

    write_monthly(text.fields_by_header(lines, headers), f"{out}/text_months")
    frames = [cast_canonical(text.type_fields(read_monthly(spark, f"{out}/text_months", TEXT_COPY_SCHEMA)))]
    frames += [conform_group(spark, group) for group in joined_groups([g for groups in by_year.values() for g in groups])]
    write_monthly(clean_trips(reduce(DataFrame.unionByName, frames), rules), f"{out}/trips")
    return read_monthly(spark, f"{out}/trips", CONFORMED_SCHEMA)
