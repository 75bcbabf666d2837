"""Readers for delivery files as they arrive from the provider.

Monthly trip files are named ``yellow_tripdata_YYYY-MM.parquet`` (or ``.csv``); the
month lives only in the file name, so it is taken from each row's file path. Building
lots come as one CSV per borough, and zone shapes as GeoJSON.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.text import file_month_from_name
from tripwise.schema import AREA_COLUMNS
from tripwise.sources.sinks import write_monthly


def with_file_month(df: DataFrame) -> DataFrame:
    """Adds ``file_month`` from each row's source file name (``_metadata.file_path``)."""
    return df.withColumn("file_month", file_month_from_name(F.col("_metadata.file_path")))


def scan_monthly_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads raw monthly Parquet files, tagging each row with the month in its file name."""
    return with_file_month(spark.read.parquet(*([paths] if isinstance(paths, str) else paths)))


def scan_month_range(df: DataFrame, start: str = "2011-01", end: str = "2023-09") -> DataFrame:
    """Rows whose delivery month lies in the inclusive range ``start``..``end`` (``YYYY-MM``).

    On a store partitioned by ``file_month`` the filter prunes whole month folders.
    """
    lo = F.lit(f"{start}-01").cast("date")
    hi = F.lit(f"{end}-01").cast("date")
    return df.where(F.col("file_month").between(lo, hi))


def scan_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Reads header CSV files with every column as text (no type inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(paths)


def csv_to_monthly_parquet(spark: SparkSession, paths: str | list[str], out: str) -> DataFrame:
    """Converts monthly CSV files to a Parquet store by delivery month, every field kept as text.

    Rerunning replaces only the months present in ``paths``.
    """
    rows = with_file_month(scan_csv(spark, paths))
    write_monthly(rows, out, months=[])
    return spark.read.parquet(out)


BUILDING_COLUMNS = {
    "ZoneDist1": T.StringType(),
    **{c: T.DoubleType() for c in AREA_COLUMNS},
    "XCoord": T.DoubleType(),
    "YCoord": T.DoubleType(),
}


def read_building_files(spark: SparkSession, paths_by_borough: Mapping[str, str]) -> DataFrame:
    """Stacks one building CSV per borough by column name, keeping repeats.

    Only the zoning code, six floor areas and coordinates are read; numbers that do not
    parse become null, and each row is tagged with its borough.
    """
    frames = []
    for borough, path in paths_by_borough.items():
        raw = scan_csv(spark, path)
        cols = [F.col(c).try_cast(t).alias(c) if c in raw.columns else F.lit(None).cast(t).alias(c)
                for c, t in BUILDING_COLUMNS.items()]
        frames.append(raw.select(F.lit(borough).alias("borough"), *cols))
    return reduce(lambda a, b: a.unionByName(b), frames)


_POINT = T.ArrayType(T.DoubleType())
GEOJSON_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.StringType()),
        ])),
    ]))),
])
_POLYGON = T.ArrayType(T.ArrayType(_POINT))
_MULTI = T.ArrayType(_POLYGON)


def _as_points(ring: Column) -> Column:
    return F.transform(ring, lambda p: F.struct(F.get(p, 0).alias("x"), F.get(p, 1).alias("y")))


def read_zone_geojson(spark: SparkSession, path: str, id_property: str = "LocationID") -> DataFrame:
    """Zone shapes from a GeoJSON FeatureCollection as (ordinal, LocationID, zone_name, borough, rings).

    ``ordinal`` is the feature's position. Polygons and multi-polygons both flatten to
    one list of rings, which the even-odd containment test reads as holes and parts.
    """
    doc = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", True).json(path)
    feats = doc.select(F.posexplode("features").alias("ordinal", "f"))
    geom = F.col("f.geometry")
    polygon = F.from_json(geom["coordinates"], _POLYGON)
    multi = F.flatten(F.from_json(geom["coordinates"], _MULTI))
    rings = F.when(geom["type"] == "MultiPolygon", multi).otherwise(polygon)
    props = F.col("f.properties")
    return feats.select(
        F.col("ordinal").cast("int").alias("ordinal"),
        props[id_property].try_cast("bigint").alias("LocationID"),
        props["zone"].alias("zone_name"),
        props["borough"].alias("borough"),
        F.transform(rings, _as_points).alias("rings"),
    )

