"""Finds passages that repeat a short piece over and over, in a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8, ... words so that equal stretches have equal
names; a name of one length is a pair of names of half that length. Two successive
occurrences of a stretch that overlap or touch, so that both fit into twice its length, are
one period apart, and the occurrences inside a run form an arithmetic progression with that
step. A run with period q holds such a progression at the first length of at least q words,
provided it is three periods long, so each length proposes its own periods and no run is
found twice. Stretches that occur once drop out, so ordinary prose ends after a few lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words searched together; a longer text is searched alone.
GROUP_WORDS = 500_000
RUN_FIELDS = ("start", "length", "period")


def periodic_runs(words: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all maximal runs in an array of word numbers.

    A run has at least ``min_length`` words and ``min_periods`` times its smallest period,
    three or more. Its words one period apart are equal, and no neighbouring word extends it.
    """
    if min_periods < 3:
        raise ValueError("runs must hold at least three periods")
    found, names, size = [], words, 1
    places = np.arange(len(words))
    while len(places):
        order = np.argsort(names, kind="stable")
        sorted_places, equal = places[order], names[order][1:] == names[order][:-1]
        gaps = np.where(equal, np.diff(sorted_places), 0)
        # Shorter steps belong to a shorter stretch; longer ones leave no room for a progression.
        step = np.zeros(len(words) + 1, dtype=np.int64)
        near = (gaps > size // 2) & (gaps <= size)
        step[sorted_places[:-1][near]] = gaps[near]
        firsts = np.flatnonzero((step[:-1] > 0) & (step[:-1] != np.r_[0, step[:-2]]))
        lasts = np.flatnonzero((step[:-1] > 0) & (step[:-1] != step[1:]))
        period = step[firsts]
        length = lasts - firsts + size + period
        kept = (length >= min_length) & (length >= min_periods * period)
        found.append(np.stack([firsts, length, period], axis=1)[kept])

        # Only stretches that occur again go on; two of them side by side make the next length.
        again = np.r_[equal, False] | np.r_[False, equal]
        number = np.zeros(len(words) + size, dtype=np.int64)
        number[sorted_places[again]] = np.cumsum(np.r_[True, ~equal])[again]
        places = np.flatnonzero((number[: len(words)] > 0) & (number[size:] > 0))
        names = number[places] * (len(words) + 1) + number[places + size]
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_texts(texts: list[list[bytes]], min_length: int, min_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts searched together, and where the runs of each text begin.

    Every text has word numbers of its own and a number between it and the next, so no run
    reaches from one text into another.
    """
    fresh = count()
    numbers: list[int] = []
    starts = [0]
    for words in texts:
        known: defaultdict[bytes, int] = defaultdict(fresh.__next__)
        numbers.extend(map(known.__getitem__, words))
        numbers.append(next(fresh))
        starts.append(len(numbers))
    runs = periodic_runs(np.array(numbers, dtype=np.int64), min_length, min_periods)
    firsts = np.searchsorted(runs[:, 0], starts)
    runs[:, 0] -= np.repeat(np.array(starts[:-1], dtype=np.int64), np.diff(firsts))
    return runs, firsts


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by single blanks, each run cut down to its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
    return b" ".join(words)


def run_finder(min_length: int = 24, min_periods: int = 3) -> Callable[[Column], Column]:
    """Column function: ``runs`` and ``collapsed``, the text with each run cut to one period.

    ``runs`` lists start (the word's number from 0), length and smallest period, by start and
    then period. Words are what blanks and line breaks separate; null counts as empty.
    """
    run_type = pa.struct([(name, pa.int64()) for name in RUN_FIELDS])

    def searched(texts: list[list[bytes]]) -> pa.StructArray:
        runs, firsts = runs_of_texts(texts, min_length, min_periods)
        collapsed = [without_repeats(words, runs[a:b]) for words, a, b in zip(texts, firsts[:-1], firsts[1:], strict=True)]
        rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], fields=list(run_type))
        lists = pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), rows)
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], names=["runs", "collapsed"])

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, group, size = [], [], 0
            for text in batch:
                group.append((text.as_py() or "").encode("utf-8").split())
                size += len(group[-1])
                if size >= GROUP_WORDS:
                    parts.append(searched(group))
                    group, size = [], 0
            parts.append(searched(group))
            yield pa.concat_arrays(parts)

    return found


def most_repeated(runs: Column) -> Column:
    """The run with the greatest length per period, compared exactly; the first of equal ones, or null."""
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")

    def better(best: Column, run: Column) -> Column:
        wins = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(wins, run).otherwise(best)

    return F.reduce(runs, none, better)


def with_periodic_runs(docs: DataFrame, text_col: str = "text", min_length: int = 24, min_periods: int = 3) -> DataFrame:
    """``docs`` with the columns ``runs`` and ``collapsed``, as ``run_finder`` gives them.

    Null and empty texts have no runs and collapse to an empty text. Repeated rows each keep
    their row, and an empty table gives no rows. All other columns stay; columns named
    ``runs`` or ``collapsed`` are replaced.
    """
    found = docs.withColumn("runs", run_finder(min_length, min_periods)(F.col(text_col)))
    return found.withColumns({"runs": F.col("runs.runs"), "collapsed": F.col("runs.collapsed")})
