"""Quality scores from a byte-level convolutional network.

The network reads raw UTF-8 bytes, so it needs no tokenizer and works in any language. A text
is cut into chunks that overlap by the width of the filters, so every place of the text is
seen once. Each filter slides over a chunk and its strongest response counts for that chunk;
the text's score follows from the mean of these responses over all its chunks. A missing
response tells as much as a strong one: a chunk that repeats one word wakes few filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored

# Bytes a filter spans, places per chunk, and texts per training step.
WIDTH = 6
CHUNK = 256
BATCH_TEXTS = 64
# Places whose responses are computed at a time, few enough for the CPU's cache.
PLACES_AT_ONCE = 1 << 12


@dataclass
class ByteNetwork:
    """Filters as one table per byte of their width: ``tables[offset, byte, filter]``."""

    tables: np.ndarray
    lows: np.ndarray
    weights: np.ndarray
    bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Response of every filter at each place of padded bytes."""
        places, index = len(data) - WIDTH + 1, data.astype(np.intp)
        out = self.tables[0].take(index[:places], axis=0)
        one = np.empty_like(out)
        for offset in range(1, WIDTH):
            out += np.take(self.tables[offset], index[offset : offset + places], axis=0, out=one, mode="clip")
        return out

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean over all chunks of the strongest response of each filter."""
        data = np.frombuffer(text + bytes(WIDTH), dtype=np.uint8)
        places = max(len(text), 1)
        total = np.zeros(len(self.lows))
        for at in range(0, places, PLACES_AT_ONCE):
            size = min(PLACES_AT_ONCE, places - at)
            found = np.maximum.reduceat(self.responses(data[at : at + size + WIDTH - 1]), np.arange(0, size, CHUNK), axis=0)
            total += np.maximum(found - self.lows, 0).sum(axis=0)
        return total / -(-places // CHUNK)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of good quality for each text."""
        if not texts:
            return np.zeros(0)
        margin = np.stack([self.pooled(t) for t in texts]) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def spread_chunks(text: bytes, count: int) -> list[bytes]:
    """Up to ``count`` chunks at even distances over the whole text, each with its overlap."""
    chunks = max(1, -(-len(text) // CHUNK))
    chosen = np.unique(np.linspace(0, chunks - 1, min(count, chunks)).round().astype(int))
    return [text[c * CHUNK : (c + 1) * CHUNK + WIDTH - 1] for c in chosen.tolist()]


def fit(chunks: list[list[bytes]], labels: np.ndarray, filters: int = 16, steps: int = 600, rate: float = 0.01) -> ByteNetwork:
    """Trains by Adam on the log loss; each text is given by some of its chunks.

    Only the place of a filter's strongest response in a chunk has a slope, so a step changes
    few entries of the tables. Without texts of both classes the result always returns the
    smoothed share of ones.
    """
    n, ones = len(labels), float(labels.sum())
    bias = float(np.log((ones + 0.5) / (n - ones + 0.5)))
    random = np.random.default_rng(11)
    params = [
        random.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32), np.zeros(filters, np.float32),
        np.zeros(filters, np.float32), np.array([bias], np.float32),
    ]
    if ones in (0.0, float(n)):
        return ByteNetwork(*params[:3], bias)
    counts = np.array([len(c) for c in chunks])
    firsts = np.r_[0, np.cumsum(counts)]
    # Padded with zero bytes to one length; responses beyond a chunk's own places don't count.
    data = np.zeros((firsts[-1], CHUNK + WIDTH - 1), dtype=np.uint8)
    places = np.zeros(firsts[-1], dtype=np.int64)
    for i, chunk in enumerate(c for text in chunks for c in text):
        data[i, : len(chunk)] = np.frombuffer(chunk, dtype=np.uint8)
        places[i] = min(max(len(chunk), 1), CHUNK)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    offsets, filter_no = np.arange(WIDTH)[:, None, None], np.arange(filters)
    for step in range(1, steps + 1):
        texts = random.integers(0, n, BATCH_TEXTS)
        rows = np.concatenate([np.arange(firsts[t], firsts[t + 1]) for t in texts])
        owner = np.repeat(np.arange(BATCH_TEXTS), counts[texts])
        part, (tables, lows, weights, b) = data[rows], params
        network = ByteNetwork(tables, lows, weights, float(b[0]))
        found = network.responses(np.r_[part.ravel(), np.zeros(WIDTH - 1, np.uint8)]).reshape(len(rows), -1, filters)
        found[np.arange(found.shape[1]) >= places[rows][:, None]] = -np.inf
        top = found.argmax(axis=1)
        high = np.take_along_axis(found, top[:, None, :], axis=1)[:, 0] - lows
        pooled = np.zeros((BATCH_TEXTS, filters))
        np.add.at(pooled, owner, np.maximum(high, 0) / counts[texts][owner][:, None])
        error = 1 / (1 + np.exp(-np.clip(pooled @ weights + b[0], -30, 30))) - labels[texts]
        error /= BATCH_TEXTS
        slope = (error / counts[texts])[owner][:, None] * weights * (high > 0)
        by_table = np.zeros_like(tables)
        hit = part[np.arange(len(rows))[None, :, None], top[None] + offsets]
        np.add.at(by_table, (offsets, hit, filter_no), np.broadcast_to(slope, hit.shape).astype(np.float32))
        slopes = [by_table, -slope.sum(axis=0), pooled.T @ error, np.array([error.sum()])]
        for p, g, moment in zip(params, slopes, moments, strict=True):
            moment[0] += 0.1 * (g - moment[0])
            moment[1] += 0.001 * (g**2 - moment[1])
            p -= (rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return ByteNetwork(*params[:3], float(params[3][0]))


def held_out(id_col: Column) -> Column:
    """True for the third of all ids, by the CRC-32 of their text, that training never sees."""
    return F.crc32(id_col.cast("string").cast("binary")) % 3 == 1


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 8000, chunks_per_text: int = 4,
    id_col: str = "doc_id", text_col: str = "text",
) -> ByteNetwork:
    """Trains on at most ``max_rows`` labels, chosen by a hash of their id.

    Of each text, up to ``chunks_per_text`` chunks at even distances travel to the driver, so
    the training set takes some ten megabytes whatever the size of the corpus. Rows with a
    null id or label are left out, and a label without a document teaches nothing.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .where("_id IS NOT NULL AND _label IN (0, 1)").distinct().orderBy(F.xxhash64("_id"), "_id", "_label").limit(max_rows)
    )

    @F.pandas_udf("array<binary>")
    def some_chunks(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: spread_chunks((t or "").encode("utf-8"), chunks_per_text))

    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = stored(sample.select("_id", "_label", some_chunks("_text").alias("chunks")), "labelled-chunks")
    # A repeated document row would otherwise let the sample outgrow its bound.
    rows = sample.dropDuplicates(["_id", "_label"]).orderBy("_id", "_label").collect()
    return fit([[bytes(c) for c in r["chunks"]] for r in rows], np.array([r["_label"] for r in rows], dtype=np.int64))


def quality_scorer(network: ByteNetwork) -> Callable[[Column], Column]:
    """Column function that gives the network's score, 0 to 1, for whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(network.score([(t or "").encode("utf-8") for t in texts]), dtype="float64")

    return scored


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` and ``predicted``.

    The network learns ``labels.quality`` from the documents outside the held-out third. Empty
    and null texts get the score of a chunk without bytes. Repeated rows each keep their row;
    a null id counts as not held out. Without labels of both classes every score is the same.
    An empty table gives no rows. Other columns are ignored, whatever their names.
    """
    network = fit_on_labels(docs, labels.where(~held_out(F.col(id_col))), "quality", id_col=id_col, text_col=text_col)
    scored = docs.select(
        F.col(id_col), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"),
        quality_scorer(network)(F.col(text_col)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
