"""Removes byte strings of a given length that also start anywhere else in the corpus.

Prefix doubling ranks the suffixes of a text by ever longer prefixes: a suffix drops out as
soon as its prefix is unique, and the work ends at the length that counts. Sorting every
byte position of a corpus would move many times its size, so positions are ranked in runs:

1. Of all strings of ``length`` bytes, those that share the same *anchor* form a run. The
   anchor is the half-length string inside them with the smallest hash, so it depends on
   their bytes alone and equal strings have equal anchors wherever they stand.
2. Spark sorts the runs by the rank of their anchor and then of all their bytes. A run with
   a unique anchor holds no repeated string and drops out. One whose bytes occur elsewhere
   is repeated as a whole.
3. Only the rest, the ends of repeated passages, is ranked string by string at full length
   in a second sort.

Ranks are hashes, so equal strings have equal ranks without a count over the whole corpus.
The sorted rows are read as a stream and compared with their neighbours, so no group of
equal strings is ever held in memory, however large. Equal runs of one task are matched before
the exchange, so only one of them has to meet the runs of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwise.llm.lineage import broadcast_below, stored

# Strings whose anchors are searched at a time; keeps the work arrays in the CPU's cache.
CHUNK = 1 << 16
PLACE_BITS = np.uint64((1 << 20) - 1)
RUN_BITS = 12
FACTOR = 0x9E3779B97F4A7C15


def powers_of_factor(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor modulo 2^64 and of its inverse."""
    out = []
    for factor in (FACTOR, pow(FACTOR, -1, 1 << 64)):
        table = np.full(size, factor, dtype=np.uint64)
        table[0] = 1
        out.append(np.cumprod(table))
    return out[0], out[1]


def anchor_runs(text: bytes, length: int, powers: np.ndarray, inverse: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """First string, number of strings and anchor rank of each run of a text, chunk by chunk."""
    half = length // 2
    window = length - half + 1
    for at in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, dtype=np.uint8, count=min(CHUNK + length - 1, len(text) - at), offset=at)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        ranks = (sums[half:] - sums[:-half]) * inverse[: len(part) - half + 1]
        for _ in range(2):
            ranks ^= ranks >> np.uint64(32)
            ranks *= np.uint64(0xD6E8FEB86659FD93)
        lowest = (ranks & ~PLACE_BITS) | np.arange(len(ranks), dtype=np.uint64)
        reach = 1
        while reach * 2 <= window:
            lowest = np.minimum(lowest[:-reach], lowest[reach:])
            reach *= 2
        if reach < window:
            lowest = np.minimum(lowest[: len(lowest) - (window - reach)], lowest[window - reach :])
        anchors = (lowest & PLACE_BITS).astype(np.int64)
        firsts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        yield firsts + at, np.diff(np.r_[firsts, len(anchors)]), ranks[anchors[firsts]]


def _batch(columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Rows ``(doc, run, anchor, rank)`` from pieces of their columns."""
    joined = [np.concatenate(c).astype(np.int64) if c else np.zeros(0, dtype=np.int64) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in joined], names=["doc", "run", "anchor", "rank"])


RANKED = "doc long, run long, anchor long, rank long"
# What a task knows of a run before any exchange: nothing, or that an equal run stands in the
# same batch. The first of equal runs still meets the other tasks' runs, the rest need not.
OPEN, FIRST_OF_SEVERAL, SETTLED = range(3)


def _with_known(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Adds ``known``, one of the three states above, to a batch of ranked runs."""
    anchors, ranks = (batch.column(name).to_numpy() for name in ("anchor", "rank"))
    order = np.lexsort((ranks, anchors))
    equal = (anchors[order][1:] == anchors[order][:-1]) & (ranks[order][1:] == ranks[order][:-1])
    known = np.full(len(order), OPEN, dtype=np.int64)
    known[order[:-1][equal]] = FIRST_OF_SEVERAL
    known[order[1:][equal]] = SETTLED
    return batch.append_column("known", pa.array(known))


def _ranked_runs(texts: DataFrame, length: int) -> DataFrame:
    """Every run of every text with the ranks of its anchor and of all its bytes.

    ``run`` packs the place of the first string and the number of strings. ``known`` tells
    which runs were already found repeated within their batch.
    """

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = powers_of_factor(CHUNK + length)
        for batch in batches:
            out: list[list[np.ndarray]] = [[], [], [], []]
            size = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = text.as_py().encode("utf-8")
                for firsts, counts, anchors in anchor_runs(data, length, *tables):
                    places = zip(firsts.tolist(), (firsts + counts + length - 1).tolist(), strict=True)
                    spans = np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in places], dtype=np.uint64)
                    for column, values in zip(out, (np.full(len(firsts), doc), firsts << RUN_BITS | counts, anchors, spans), strict=True):
                        column.append(values)
                    size += len(firsts)
                if size > 100_000:
                    yield _with_known(_batch(out))
                    out, size = [[], [], [], []], 0
            yield _with_known(_batch(out))

    return texts.mapInArrow(ranked, f"{RANKED}, known long")


def _ranked_strings(texts: DataFrame, length: int) -> DataFrame:
    """Each single string of the given runs with the rank of its bytes.

    Strings of runs that are known to be repeated have a count of 0: they are there to be
    found by others.
    """

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts_, runs, anchors, flags = (batch.column(i) for i in range(5))
            out: list[list[np.ndarray]] = [[], [], [], []]
            size = 0
            for i, doc in enumerate(docs.to_pylist()):
                data = texts_[i].as_py().encode("utf-8")
                for run, anchor, repeated in zip(runs[i].as_py(), anchors[i].as_py(), flags[i].as_py(), strict=True):
                    first, count = run >> RUN_BITS, run & ((1 << RUN_BITS) - 1)
                    found = np.array([xxhash.xxh64_intdigest(data[a : a + length]) for a in range(first, first + count)], dtype=np.uint64)
                    places = np.arange(first, first + count) << RUN_BITS | int(not repeated)
                    for column, values in zip(out, (np.full(count, doc), places, np.full(count, anchor), found), strict=True):
                        column.append(values)
                    size += count
                if size > 100_000:
                    yield _batch(out)
                    out, size = [[], [], [], []], 0
            yield _batch(out)

    return texts.mapInArrow(ranked, RANKED)


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Streams the rows of a sorted partition with two flags for each neighbour.

    The first four columns are those of ``RANKED``. The flags tell whether the row before and the row after have the same anchor, and whether
    they have the same anchor and rank. One row is held back until its successor is known.
    """
    before = held = None
    for batch in chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy() for c in batch.columns]) if batch is not None else None
        rows = held if rows is None else rows if held is None else np.concatenate([held, rows], axis=1)
        if rows is None:
            return
        ready = rows.shape[1] - (batch is not None)
        if ready:
            around = rows if before is None else np.concatenate([before, rows], axis=1)
            equal = around[2:4, 1:] == around[2:4, :-1]
            equal = np.stack([equal[0], equal.all(axis=0)])
            edge = np.zeros((2, 1), dtype=bool)
            equal = np.concatenate(([edge] if before is None else []) + [equal] + ([edge] if batch is None else []), axis=1)
            yield rows[:, :ready], equal[:, :ready], equal[:, 1 : ready + 1]
            before = rows[:, ready - 1 : ready]
        held = rows[:, ready:]


def _marked_runs(ranked: DataFrame) -> DataFrame:
    """The runs whose anchor is not unique, sorted by rank.

    ``repeated`` tells whether all bytes of the run stand elsewhere too. ``go_on`` marks the
    runs whose single strings must be ranked: those that are not repeated, and of repeated
    ones the row next to another rank of the same anchor, as the partner of such strings.

    Runs that their own task has settled are dealt out evenly rather than by anchor, so a
    passage that fills whole documents doesn't land in one task.
    """

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, before, after in _with_neighbours(batches):
            repeated = before[1] | after[1] | (rows[4] != OPEN)
            go_on = ~repeated | (before[0] & ~before[1]) | (after[0] & ~after[1])
            keep = before[0] | after[0] | repeated
            values = [*(pa.array(c[keep]) for c in rows[:3]), pa.array(repeated[keep]), pa.array(go_on[keep])]
            yield pa.RecordBatch.from_arrays(values, names=["doc", "run", "anchor", "repeated", "go_on"])

    dealt = F.when(F.col("known") == SETTLED, F.xxhash64("doc", "run")).otherwise(F.col("anchor"))
    ordered = ranked.repartition(dealt).sortWithinPartitions("anchor", "rank")
    return ordered.mapInArrow(marked, "doc long, run long, anchor long, repeated boolean, go_on boolean")


def _repeated_strings(ranked: DataFrame) -> DataFrame:
    """Rows ``(doc, run)`` of the strings whose rank another row shares."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, before, after in _with_neighbours(batches):
            keep = (before[1] | after[1]) & (rows[1] & ((1 << RUN_BITS) - 1) > 0)
            yield pa.RecordBatch.from_arrays([pa.array(rows[0][keep]), pa.array(rows[1][keep])], names=["doc", "run"])

    return ranked.repartition("anchor", "rank").sortWithinPartitions("anchor", "rank").mapInArrow(marked, "doc long, run long")


def _by_document(runs: DataFrame, *values: str) -> DataFrame:
    """One row per document with arrays of the given columns, broadcast while they are few."""
    grouped = stored(runs.groupBy("doc").agg(F.collect_set(F.struct(*values)).alias("found")), "runs-by-document")
    return broadcast_below(grouped, 8 * len(values) * F.size("found") + 64)


def repeated_spans(docs: DataFrame, length: int = 200, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``spans``: the byte ranges that repeated strings cover.

    A string of ``length`` bytes counts as repeated if it also starts at any other place of
    any text, the same one and overlapping places included. ``spans`` lists the maximal
    covered ranges of the text's UTF-8 bytes as ``(start, stop)``, in order.

    Null texts count as empty; they and texts shorter than ``length`` have no spans. Two
    equal rows repeat each other. All other columns stay as they are, whatever their names; a
    column named ``spans`` is replaced. An empty table gives no rows. Rows are told apart by a
    key that is stored with them, since ids may be null or repeated.
    """
    if not 2 <= length < 1 << RUN_BITS:
        raise ValueError(f"length must be from 2 to {(1 << RUN_BITS) - 1}")
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("doc"), F.struct("*").alias("fields")), "keyed-documents")
    texts = keyed.select("doc", F.col(f"fields.`{text_col}`").alias("text")).where(F.octet_length("text") >= length)
    runs = stored(_marked_runs(_ranked_runs(texts, length)), "repeated-runs")
    again = _by_document(runs.where("go_on"), "run", "anchor", "repeated")
    again = texts.join(again, "doc").select("doc", "text", "found.run", "found.anchor", "found.repeated")
    strings = _repeated_strings(_ranked_strings(again, length))

    covered = runs.where("repeated").select("doc", "run").union(strings)
    start = F.shiftright("run", RUN_BITS)
    covered = covered.select("doc", start.alias("start"), (start + F.col("run").bitwiseAND((1 << RUN_BITS) - 1) + (length - 1)).alias("stop"))
    in_order = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    spans = opens.withColumn("span", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = stored(spans.groupBy("doc", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop")), "repeated-spans")
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    others = [F.col(f"fields.`{name}`") for name in docs.columns if name.lower() != "spans"]
    found = keyed.join(_by_document(spans, "start", "stop"), "doc", "left")
    return found.select(*others, F.coalesce(F.array_sort("found"), none).alias("spans"))


@F.pandas_udf(T.BinaryType())
def outside_spans(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
    """Bytes of each text that lie outside its spans, joined; they need not be valid UTF-8."""

    def kept(text: str | None, starts: np.ndarray, stops: np.ndarray) -> bytes:
        data = (text or "").encode("utf-8")
        return b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)], strict=True))

    return pd.Series([kept(*row) for row in zip(texts, starts, stops, strict=True)])
