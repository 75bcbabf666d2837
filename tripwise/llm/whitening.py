"""Whitens embeddings: rotates them to uncorrelated components of unit variance.

Sums over all vectors are taken batch by batch within tasks and then added up in two steps,
so only one matrix of the vectors' dimensions reaches the driver. Its eigenvectors come from
``polar``; they are small enough to travel to every task, which projects its own vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored
from tripwise.llm.polar import EPSILON, symmetric_eigenpairs

# Tasks that add up the partial sums before a last one joins their results.
SUMMING_TASKS = 16


@dataclass
class Whitening:
    """What whitening learned: ``n`` distinct vectors, their sums, and the leading components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def scales(self) -> np.ndarray:
        """One over each component's deviation; NaN for components without variance."""
        least = len(self.sums) * EPSILON * max(self.variances.max(initial=0.0), 0.0)
        return np.where(self.variances > least, 1 / np.sqrt(np.where(self.variances > least, self.variances, 1.0)), np.nan)

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of grid vectors, one row each."""
        return (x - self.sums / self.n) @ self.components * self.scales

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over all dimensions of ``(n * x - sums) ** 2``, exact; None beyond 64 bits.

        Wrapping integer arithmetic is exact whenever the result fits, whatever its parts do.
        """
        with np.errstate(over="ignore"):
            exact = ((x * np.int64(self.n) - self.sums) ** 2).sum(axis=1)
        rough = ((x.astype(float) * self.n - self.sums) ** 2).sum(axis=1)
        return [int(e) if r < 2.0**63 * (1 - 1e-9) else None for e, r in zip(exact, rough, strict=True)]


def on_grid(vectors: DataFrame, steps: int, id_col: str, vector_col: str) -> DataFrame:
    """Rows ``(id, x)``: vectors in whole numbers of ``1 / steps``, rounded down.

    Vectors that are null, empty or hold null or non-finite entries are left out, and so are
    those of another length than the most common one.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & (F.size(v) > 0)
    rows = vectors.where(F.coalesce(finite, F.lit(False)))
    rows = stored(rows.select(F.col(id_col).alias("id"), F.transform(v, lambda c: F.floor(c * steps)).alias("x")), "grid-vectors")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (common["size"] if common else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """Sum over all batches of ``x`` of the flat array that ``part`` makes of each; None without rows."""

    def added(values: Callable[[np.ndarray], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    value = values(_matrix(batch.column(0)))
                    total = value if total is None else total + value
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

        return summed

    schema = f"part array<{kind}>"
    parts = vectors.select("x").mapInArrow(added(part), schema)
    for tasks in (SUMMING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(added(lambda rows: rows.sum(axis=0)), schema)
    row = parts.first()
    return None if row is None else np.array(row["part"])


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """Learns the ``components`` directions of largest variance of the grid vectors ``x``; None without any.

    The mean is subtracted before anything is multiplied, so vectors far from the origin lose
    no digits.
    """
    n = distinct.count()
    if not n:
        return None
    sums = _total(distinct, lambda x: x.sum(axis=0), "bigint")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return (centred.T @ centred).ravel()

    covariance = _total(distinct, products, "double").reshape(len(sums), -1) / n
    values, vectors = symmetric_eigenpairs(covariance)
    trace = float(np.trace(covariance))
    shares = values / trace if trace > 0 else np.full(len(values), np.nan)
    return Whitening(n, sums, vectors[:, :components], values[:components], shares[:components])


def identity_error(distinct: DataFrame, whitening: Whitening) -> float | None:
    """Largest entry by which the covariance of the whitened vectors differs from the identity.

    Components without variance do not count; None if there are no others.
    """
    used = ~np.isnan(whitening.scales)
    if not used.any():
        return None

    def products(x: np.ndarray) -> np.ndarray:
        white = whitening.project(x)[:, used]
        return (white.T @ white).ravel()

    size = int(used.sum())
    covariance = _total(distinct, products, "double").reshape(size, size) / whitening.n
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(
    vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per usable vector and component, as a digest of its whitened form.

    The columns are the id, ``component`` from 1 by falling variance, ``n`` distinct vectors,
    ``deviation`` (the squared distance from their mean, times ``n`` squared, in whole grid
    steps), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (see there). Repeated vectors weigh once in what is learned, so copies do
    not turn the components, but each row is whitened.

    Vectors that are null, empty, of an uncommon length or hold null or non-finite entries are
    dropped. Vectors of fewer dimensions than ``components`` have fewer. ``whitened`` is null
    for a component without variance, and ``explained`` where no vector differs from another.
    An empty table gives no rows. Other columns are ignored, whatever their names.
    """
    rows = on_grid(vectors, steps, id_col, vector_col)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    whitening = fit_whitening(distinct, components)
    kind = "array<struct<component: int, whitened: double, explained: double>>"
    schema = f"id {rows.schema['id'].dataType.simpleString()}, deviation long, parts {kind}"
    error = identity_error(distinct, whitening) if whitening else None

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or whitening is None:
                continue
            x = _matrix(batch.column(1))
            white = whitening.project(x)
            size = white.shape[1]
            columns = [np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)), white.ravel(), np.tile(whitening.explained, len(x))]
            flat = pa.StructArray.from_arrays([pa.array(c, from_pandas=True) for c in columns], names=["component", "whitened", "explained"])
            parts = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * size), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(whitening.deviations(x), pa.int64()), parts], names=["id", "deviation", "parts"])

    n = whitening.n if whitening else 0
    return rows.mapInArrow(projected, schema).select("id", "deviation", F.explode("parts").alias("part")).select(
        F.col("id").alias(id_col), "part.component", F.lit(n).cast("long").alias("n"), "deviation", "part.whitened", "part.explained",
        F.lit(error).cast("double").alias("identity_error"),
    )
