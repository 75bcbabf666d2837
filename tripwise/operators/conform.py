"""Schema conformance for deliveries whose columns drift between files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.functions.text import integer_part_or_null
from tripwise.schema import CONFORMED_SCHEMA

# Old column names and their canonical names.
COLUMN_ALIASES = {"Tip_Amt": "tip_amount"}


def resolve_aliases(df: DataFrame, aliases: Mapping[str, str] = COLUMN_ALIASES) -> DataFrame:
    """Renames old column names, in any case, to their canonical names where present."""
    known = {old.lower(): new for old, new in aliases.items()}
    return df.withColumnsRenamed({c: known[c.lower()] for c in df.columns if c.lower() in known})


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keeps the columns named in ``mapping`` (in its order), renamed to their new names."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def _cast(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, T.LongType) and isinstance(source, T.StringType):
        # Integer strings may be written as decimals ("1.0"): take the integer part.
        return integer_part_or_null(c)
    return c.try_cast(target)


def add_missing_columns(df: DataFrame, schema: T.StructType = CONFORMED_SCHEMA) -> DataFrame:
    """Adds every field of ``schema`` absent from ``df`` as a typed null."""
    present = {c.lower() for c in df.columns}
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name.lower() not in present]
    return df.select("*", *missing)


def cast_canonical(df: DataFrame, schema: T.StructType = CONFORMED_SCHEMA) -> DataFrame:
    """Selects, orders and casts the schema's columns, found in any case; others are dropped.

    Values that do not convert become null rather than failing the job.
    """
    df = add_missing_columns(resolve_aliases(df), schema)
    types = {f.name.lower(): f.dataType for f in df.schema.fields}
    return df.select(*[_cast(F.col(f.name), types[f.name.lower()], f.dataType).alias(f.name) for f in schema.fields])


def conform_frames(frames: Iterable[DataFrame], schema: T.StructType = CONFORMED_SCHEMA) -> DataFrame:
    """Gives every frame (one per footer schema) the same schema and stacks them.

    Files whose physical types differ cannot be read as one Parquet scan, so callers
    read each schema group separately and conform them here.
    """
    return reduce(lambda a, b: a.unionByName(b), [cast_canonical(f, schema) for f in frames])
