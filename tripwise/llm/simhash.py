"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints are compared through a covering code. The 64 bits are cut into two halves of
32. Two fingerprints that differ in at most ``max_bits`` bits differ in at most
``max_bits // 2`` bits of one half. The anchors of a half are the words of the (31, 26)
Hamming code with one free bit: every 32-bit word lies within one bit of an anchor. Each
fingerprint has its nearest anchor as home and is copied to every anchor within
``1 + max_bits // 2`` bits, so a close pair always meets at the home of either. With 2^27
anchors per half, the rows that meet at one anchor stay few for billions of documents.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.components import connected_components
from tripwise.llm.lineage import stored
from tripwise.operators.joins import broadcast_if_small

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Shingles whose bits are counted at a time, which bounds the memory a long text takes.
SHINGLES_AT_ONCE = 1 << 16
HALF_BITS = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text: a bit is set when over half of the shingle hashes set it.

    Words are runs of anything but blanks and line breaks, with A-Z in lower case. A
    shingle's hash is the XXH64 of its words joined by single blanks, with seed 42. A
    text of fewer words than a shingle is one shingle; without words the result is 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words))
    firsts, lasts = starts[: len(words) - span + 1].tolist(), ends[span - 1 :].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(firsts), SHINGLES_AT_ONCE):
        some = zip(firsts[at : at + SHINGLES_AT_ONCE], lasts[at : at + SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in some], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(firsts), bitorder="little").view("<u8")[0])


def fingerprint_column(text_col: str, shingle_words: int) -> Column:
    """The 64-bit fingerprint of every text as a signed long."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text_col)


def _syndrome(flips: tuple[int, ...]) -> int:
    """Syndrome of a 32-bit word with these bits set; bit 31 is free and does not count."""
    out = 0
    for bit in flips:
        out ^= bit + 1 if bit < 31 else 0
    return out


def _masks(radius: int) -> list[list[int]]:
    """For each syndrome, the flips of at most ``radius`` bits that lead to an anchor."""
    found: list[list[int]] = [[] for _ in range(HALF_BITS)]
    for size in range(radius + 1):
        for flips in combinations(range(HALF_BITS), size):
            found[_syndrome(flips)].append(sum(1 << bit for bit in flips))
    return found


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` with a < b between distinct fingerprints ``fp`` at most ``max_bits`` apart.

    Every such pair is found. Equal fingerprints must be collapsed beforehand.
    """
    halves = prints.select(
        "fp", F.posexplode(F.array(F.expr("fp & 4294967295"), F.expr("shiftrightunsigned(fp, 32)"))).alias("half", "word")
    )
    parity = [sum(1 << i for i in range(31) if (i + 1) >> j & 1) for j in range(5)]
    syndrome = sum((F.bit_count(F.col("word").bitwiseAND(F.lit(m))) % 2 * (1 << j) for j, m in enumerate(parity)), F.lit(0))
    halves = halves.withColumn("syndrome", syndrome.cast("int"))

    def table(values: list[list[int]]) -> F.Column:
        return F.expr(f"array({', '.join(f'array({', '.join(f'{v}L' for v in row)})' for row in values)})")

    nearest = [[sum(1 << bit for bit in ([s - 1] if s else []))] for s in range(HALF_BITS)]
    homes = halves.select(
        "half", F.col("word").bitwiseXOR(table(nearest)[F.col("syndrome")][0]).alias("anchor"), F.col("fp").alias("a")
    )
    copies = halves.select(
        "half", "word", F.col("fp").alias("b"), F.explode(table(_masks(1 + max_bits // 2))[F.col("syndrome")]).alias("mask")
    ).select("half", F.col("word").bitwiseXOR(F.col("mask")).alias("anchor"), "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Spark sizes the copies by the rows before the explode, up to 17 times fewer, and might broadcast them.
    return homes.join(copies.hint("merge"), (homes["half"] == copies["half"]) & (homes["anchor"] == copies["anchor"]) & near).select("a", "b")


def with_group_minimum(prints: DataFrame, value: Column, max_bits: int) -> DataFrame:
    """Adds ``first`` to rows with a fingerprint ``fp``: the smallest ``value`` of their near-duplicate group."""
    distinct = stored(prints.groupBy("fp").agg(F.min(value).alias("first_of_print")), "distinct-fingerprints")
    roots = connected_components(close_pairs(distinct.select("fp"), max_bits)).toDF("fp", "root")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_of_print").alias("first"))
    return prints.join(rooted.join(smallest, "root").select("fp", "first"), "fp")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fp`` (signed long) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints
    at most ``max_bits`` apart, the document's own id included. Null and empty texts have
    fingerprint 0 and link like any other. Repeated rows each keep their row; a null id
    joins a group but is never its ``component_id`` unless all its ids are null. An empty
    table gives no rows. Other columns are ignored, whatever their names.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fp")), "fingerprints")
    grouped = with_group_minimum(prints, F.col("id"), max_bits)
    return grouped.select(F.col("id").alias(id_col), "fp", F.col("first").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keeps one row of each near-duplicate group, all columns intact.

    It is the row with the smallest id, or any one of them if that id is repeated. Rows with
    a null id stay only if their whole group has none. Rows are told apart by a key that is
    stored with them, since ids may be null or repeated.
    """
    keyed = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
        fingerprint_column(text_col, shingle_words).alias("fp"),
    )
    keyed = stored(keyed, "fingerprinted-documents")
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    grouped = with_group_minimum(keyed.select("id", "row", "fp"), order, max_bits)
    dropped = stored(grouped.where(F.col("row") != F.col("first.row")).select("row"), "near-duplicates")
    return keyed.join(broadcast_if_small(dropped), "row", "left_anti").select("doc.*")
