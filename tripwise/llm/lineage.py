"""Lineage cuts on shared storage, so that a lost executor never restarts a long chain."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.sources.workspace import shared_folder


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared work area and read back.

    Later steps read single columns of it, and each call takes a new folder, so a waiting
    query never loses the files it reads. The folders stay until someone empties the area
    while no job runs. Readers and writers hold a row group of a file in memory; for tables of
    very large rows ``rows_at_once`` bounds its rows.
    """
    path = f"{shared_folder(df.sparkSession)}/tripwise/corpus/{name}-{uuid.uuid4().hex}"
    writer = df.write.option("parquet.block.row.count.limit", rows_at_once) if rows_at_once else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Bytes of a table that may be sent to every task.
BROADCAST_BYTES = 64 << 20


def broadcast_below(df: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Marks a stored table for broadcast while its rows, of ``row_bytes`` each, stay within ``limit`` bytes.

    Beyond it the join shuffles instead.
    """
    size = df.agg(F.sum(row_bytes.cast("long"))).first()[0]
    return F.broadcast(df) if (size or 0) <= limit else df
