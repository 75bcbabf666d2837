"""Nearest neighbours by inner product through one-bit codes of randomly rotated vectors.

A rotated unit vector is coded by the signs of its components. With the share of the vector
that its code keeps, the code gives an unbiased estimate of any inner product, and a bound
on the error that nearly always holds. The vectors with the best estimates are compared
exactly, and after them only those whose upper bound reaches the k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that one task compares.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
# Queries whose estimates are held in memory at a time.
QUERIES_AT_ONCE = 64


def usable(vector: Column) -> Column:
    """True for vectors with only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits of the rotated vectors, their lengths and the share each code keeps."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def may_be_nearest(vectors: np.ndarray, queries: np.ndarray, guesses: np.ndarray, error: np.ndarray, k: int) -> np.ndarray:
    """For every query and vector, whether the vector may be one of the ``k`` nearest.

    ``guesses`` are estimated inner products, off by ``error`` at most; those of minus infinity
    take no part. The ``k`` vectors with the best estimates are scored exactly. Their lowest
    score is a floor that all others must be able to reach.
    """
    if guesses.shape[1] <= k:
        return guesses > -np.inf
    first = np.argpartition(guesses, guesses.shape[1] - k, axis=1)[:, guesses.shape[1] - k :]
    floor = np.einsum("qkd,qd->qk", vectors[first], queries).min(axis=1)
    able = guesses + error >= floor[:, None]
    np.put_along_axis(able, first, True, axis=1)
    return able & (guesses > -np.inf)


def nearest(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, width: float) -> Iterator[tuple]:
    """``(query_id, ids, scores)`` of up to ``k`` nearest vectors for every query.

    The bits are unpacked once, so one matrix product gives the estimates of many queries, and
    another the exact scores of all vectors that one of these queries needs. Lengths are taken
    relative to the longest vector, which suits single precision.
    """
    codes, lengths, share = one_bit_codes(vectors)
    size, longest = vectors.shape[1], lengths.max()
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    scale = (lengths / longest / share / np.sqrt(size)).astype(np.float32)
    error = (width * lengths / longest * np.sqrt(np.maximum(1 - share**2, 0)) / share / np.sqrt(max(size - 1, 1))).astype(np.float32)
    scaled = vectors / longest
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        some, some_ids = queries[at : at + QUERIES_AT_ONCE], query_ids[at : at + QUERIES_AT_ONCE]
        units = some / np.linalg.norm(some, axis=1)[:, None]
        guesses = (units @ rotation(size).T).astype(np.float32) @ signs.T * scale
        guesses[some_ids[:, None] == ids] = -np.inf
        able = may_be_nearest(scaled, units, guesses, error, k)
        chosen = np.flatnonzero(able.any(axis=0))
        scores = np.where(able[:, chosen], units @ scaled[chosen].T, -np.inf)
        for query_id, query, row in zip(some_ids, some, scores, strict=True):
            floor = np.partition(row, len(row) - k)[len(row) - k] if len(row) > k else -np.inf
            near = chosen[(row >= floor - 1e-10) & (row > -np.inf)]
            # Scored once more row by row: a matrix product may round equal vectors differently.
            exact = (vectors[near] * query).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            yield query_id, ids[near][best], exact[best]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, width: float = 2.5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Rows ``(query_id, rank, vec_id, score)``: the ``k`` nearest found for every query row.

    Queries are the rows where ``queries`` is true; all rows but the query's own are
    candidates. The score is the inner product of the stored vectors in double precision,
    and ties go to the smaller id. ``width`` is the error bound in standard deviations.

    Vectors that are null, empty, zero or hold null or non-finite components take no part,
    nor do rows without an id. Vectors are only compared with those of equal length. Repeated
    rows count once. An empty table gives no rows.

    Vectors and queries are dealt into blocks, and each pair of blocks is one piece of work,
    so both may grow without limit.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v"))).dropDuplicates(["id", "v"])
    n, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(8, -(-n // BLOCK_VECTORS)), max(1, -(-asked // BLOCK_QUERIES))
    hashed = F.xxhash64("id")
    size = F.size("v").alias("size")
    here = rows.select("id", "v", size, F.pmod(hashed, F.lit(blocks)).cast("int").alias("b"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    asks = rows.where("asks").select("id", "v", size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("b"), F.pmod(hashed, F.lit(query_blocks)).cast("int").alias("q"))

    def compared(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = nearest(left["id"].to_numpy(), np.stack(left["v"]), right["id"].to_numpy(), np.stack(right["v"]), k, width)
        return pd.concat([pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found])

    keys = ["size", "b", "q"]
    found = here.groupBy(keys).cogroup(asks.groupBy(keys)).applyInPandas(compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
