"""Benchmark decontamination by phrase search over a positional inverted index.

The index is cut into segments of whole documents, as search engines do, so one task can
answer every phrase for its segment and no posting list is ever gathered across the corpus.
A phrase is looked up from its rarest word in the segment: that word's positions, less its
offset in the phrase, are the candidate starts, and the offset-adjusted positions of the
next rarest words thin them out.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored
from tripwise.operators.joins import broadcast_if_small

# Maps text bytes to words: A-Z in lower case, ASCII other than letters and digits to blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Words of one index segment; a longer document has a segment of its own.
SEGMENT_WORDS = 500_000
# Segments, of some megabytes each, that a task holds at a time when it writes or reads the index.
SEGMENTS_AT_ONCE = 4
# Benchmark words that one search pass sends to every task.
PASS_WORDS = 200_000

INDEX_SCHEMA = "doc_ids array<long>, doc_words array<int>, terms array<long>, starts array<int>, positions array<int>"
MATCH_SCHEMA = "segment long, doc int, item_id string, first int, last int"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


def _term(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def _segment(ids: list, texts: list[np.ndarray], numbers: dict[bytes, int]) -> dict:
    """Postings of some documents: sorted terms, where each one's positions start, and the positions.

    Texts are arrays of the ``numbers`` that stand for their words.
    """
    tokens = np.concatenate(texts) if texts else np.zeros(0, dtype=np.int32)
    hashes = np.array([_term(w) for w in numbers], dtype=np.int64)
    by_term = np.argsort(hashes)
    rank = np.empty(len(hashes), dtype=np.int32)
    rank[by_term] = np.arange(len(hashes), dtype=np.int32)
    tokens = rank[tokens] if len(tokens) else tokens
    starts = np.r_[0, np.cumsum(np.bincount(tokens, minlength=len(hashes)))]
    return {
        "doc_ids": ids, "doc_words": [len(words) for words in texts], "terms": hashes[by_term],
        "starts": starts.astype(np.int32), "positions": np.argsort(tokens, kind="stable").astype(np.int32),
    }


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stores the positions of every word of every document, one row per segment of documents."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(ids: list, texts: list[np.ndarray], numbers: dict[bytes, int]) -> pa.RecordBatch:
            values = _segment(ids, texts, numbers)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([v], pa.list_(k)) for v, k in zip(values.values(), kinds, strict=True)], names=list(values)
            )

        ids, texts, size = [], [], 0
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(text.as_py())
                if ids and size + len(words) > SEGMENT_WORDS:
                    yield row(ids, texts, numbers)
                    ids, texts, size = [], [], 0
                    numbers = defaultdict(count().__next__)
                ids.append(doc_id)
                texts.append(np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words)))
                size += len(words)
        if ids:
            yield row(ids, texts, numbers)

    columns = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    index = columns.mapInArrow(indexed, INDEX_SCHEMA)
    return stored(index.withColumn("segment", F.monotonically_increasing_id()), "postings", SEGMENTS_AT_ONCE)


class Phrases:
    """Phrases of up to ``width`` words as a table of terms, ready to be searched in segments."""

    def __init__(self, items: list[tuple[str, list[bytes]]], width: int):
        windows = [(i, words[at : at + width]) for i, words in items if words for at in range(max(1, len(words) - width + 1))]
        self.items = [i for i, _ in windows]
        self.lengths = np.array([len(w) for _, w in windows], dtype=np.int64)
        self.terms = np.zeros((len(windows), width), dtype=np.int64)
        for row, (_, words) in enumerate(windows):
            self.terms[row, : len(words)] = [_term(w) for w in words]
        self.used = np.arange(width) < self.lengths[:, None]

    def find(self, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and start positions of the phrases in one segment.

        With ``slop`` above 0 each word may stand that many places off its own, which gives
        proximity matches.
        """
        none = np.zeros(0, dtype=np.int64)
        if not len(terms) or not len(self.items):
            return none, none
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        known = np.flatnonzero(((terms[at] == self.terms) | ~self.used).all(axis=1))
        at, used = at[known], self.used[known]
        counts = np.where(used, starts[at + 1] - starts[at], np.iinfo(np.int32).max)
        rarest = np.argsort(counts, axis=1, kind="stable")
        # One sorted key per posting: its term, then its position. The gap keeps terms apart.
        gap = int(positions.max()) + self.terms.shape[1] + slop + 2
        keys = np.repeat(np.arange(len(terms), dtype=np.int64), np.diff(starts)) * gap + positions
        lead = np.arange(len(known))
        sizes = counts[lead, rarest[:, 0]].astype(np.int64)
        phrase = np.repeat(lead, sizes)
        place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        begin = positions[starts[at[phrase, rarest[phrase, 0]]] + place].astype(np.int64) - rarest[phrase, 0]
        for turn in range(1, self.terms.shape[1]):
            offset = rarest[phrase, turn]
            wanted = at[phrase, offset] * gap + begin + offset
            near = keys[np.minimum(np.searchsorted(keys, wanted - slop), len(keys) - 1)]
            keep = ~used[phrase, offset] | ((near >= wanted - slop) & (near <= wanted + slop))
            phrase, begin = phrase[keep], begin[keep]
        return known[phrase], begin


def search(index: DataFrame, phrases: Phrases, slop: int = 0) -> DataFrame:
    """Occurrences of the phrases: segment, place of the document in it, item and word range."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                terms, starts, positions, words = (
                    row[c].values.to_numpy(zero_copy_only=False) for c in ("terms", "starts", "positions", "doc_words")
                )
                # Documents stand ``slop`` places apart, so no match reaches into the next one.
                ends = np.cumsum(words, dtype=np.int64)
                positions = positions + np.searchsorted(ends, positions, side="right") * slop if slop else positions
                ends += np.arange(len(ends)) * slop
                found, begin = phrases.find(terms, starts, positions, slop)
                last = begin + phrases.lengths[found] - 1
                doc = np.searchsorted(ends, begin, side="right")
                inside = (begin >= 0) & (last < np.r_[ends, 0][doc])
                found, begin, last, doc = found[inside], begin[inside], last[inside], doc[inside]
                base = (ends - words)[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(doc), row["segment"].as_py())), pa.array(doc.astype(np.int32)),
                     pa.array([phrases.items[f] for f in found], pa.string()),
                     pa.array((begin - base).astype(np.int32)), pa.array((last - base).astype(np.int32))],
                    names=["segment", "doc", "item_id", "first", "last"],
                )

    return index.select("segment", "doc_words", "terms", "starts", "positions").mapInArrow(matched, MATCH_SCHEMA)


def _passes(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items in lists of a bounded number of words."""
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        words = words_of(text)
        if block and size + len(words) > PASS_WORDS:
            yield block
            block, size = [], 0
        block.append((item_id, words))
        size += len(words)
    yield block


def contamination(
    docs: DataFrame, items: DataFrame, width: int = 13, slop: int = 0, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    A window is ``width`` consecutive words of an item, or the whole item if shorter.
    ``n_hit`` counts the document's words inside any occurrence of a window and
    ``item_ids`` lists the items with one, sorted as strings. A document is contaminated
    when at least a twentieth of its words are hit.

    Null and empty texts have no words, and such items have no window. Items with a null id
    count as hits but are not listed. Repeated rows each keep their row. A benchmark larger
    than one pass is searched in several. Empty tables give no rows or no hits.
    """
    index = build_index(docs, id_col, text_col)
    texts = items.select(F.col(item_col).cast("string"), F.col(item_text_col))
    matches = reduce(DataFrame.union, [stored(search(index, Phrases(block, width), slop), "matches") for block in _passes(texts)])
    before = Window.partitionBy("segment", "doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    spans = matches.groupBy("segment", "doc", "first", "last").agg(F.collect_set("item_id").alias("items"))
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    fresh = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, reached), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy("segment", "doc").agg(
        F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")
    )
    every = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "of"))
    n_hit, n_words = F.coalesce("n_hit", F.lit(0)), F.col("of.doc_words").cast("long")
    return every.join(hits, ["segment", "doc"], "left").select(
        F.col("of.doc_ids").alias(id_col), n_words.alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= n_words)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Keeps the documents that are not contaminated, all columns intact.

    The text alone decides, so documents are told apart by a 64-bit hash of it, and null or
    repeated ids change nothing. A clean text goes by mistake only if it shares its hash with a
    contaminated one: among ten billion documents, with ten million of them contaminated, the
    chance of a single such case is one in 200.
    """
    key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    found = contamination(texts, items, id_col="key", text_col="text", **options).where("contaminated")
    dropped = stored(found.select("key").distinct(), "contaminated")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return rows.join(broadcast_if_small(dropped), "key", "left_anti").select("doc.*")


def items_digest(item_ids: Column) -> Column:
    """SHA-256 of the comma-joined item ids, in lower-case hex."""
    return F.sha2(F.array_join(item_ids, ",").cast("binary"), 256)
