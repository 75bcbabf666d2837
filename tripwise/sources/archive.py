"""Reads archives of Parquet files whose columns and types differ from file to file.

One Parquet scan needs one type per column. Files are therefore put into groups whose schemas
fit together, and each group is scanned once, however many files it has.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

SchemaGroup = tuple[T.StructType, list[str]]


def _merged(a: T.StructType, b: T.StructType) -> T.StructType | None:
    """All columns of both schemas, or None if they give one column two types."""
    types = {f.name.lower(): f.dataType for f in a.fields}
    if any(types.get(f.name.lower(), f.dataType) != f.dataType for f in b.fields):
        return None
    return T.StructType(a.fields + [f for f in b.fields if f.name.lower() not in types])


def joined_groups(groups: list[SchemaGroup]) -> list[SchemaGroup]:
    """Joins groups whose schemas fit together; the order of the files is kept within a group."""
    out: list[SchemaGroup] = []
    for schema, paths in groups:
        for i, (known, known_paths) in enumerate(out):
            if (both := _merged(known, schema)) is not None:
                out[i] = (both, known_paths + paths)
                break
        else:
            out.append((schema, paths))
    return out


def schema_groups(spark: SparkSession, paths: list[str]) -> list[SchemaGroup]:
    """Groups of Parquet files that one scan can read, each with all columns of its files.

    Spark reads the footers in parallel and merges them. Where two types clash, the list is
    halved and both halves are tried again, so sorted files with few changes of type take few
    attempts.
    """
    if not paths:
        return []
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*paths).schema, paths)]
    except Exception as error:
        if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    half = len(paths) // 2
    return joined_groups(schema_groups(spark, paths[:half]) + schema_groups(spark, paths[half:]))
