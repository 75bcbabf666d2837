"""Token counts of whole texts under a byte-pair encoding, by batched array merging.

The tokenizer file is read once and sent to the tasks. Texts are cut at blanks, and each
distinct piece of text is normalised and pre-split by the tokenizer's own library. New
pre-tokens are then merged together: their symbols lie in one flat array, and every pass
applies to each sequence the pair of lowest rank it holds, at all its places at once. What
is left of a sequence when no pair has a rank is its number of tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_RANK = np.iinfo(np.int64).max
# Pieces whose counts a task keeps; beyond it the task starts a new memory.
KEPT_PIECES = 1_000_000
# Pieces of text that are counted together, and new ones that are merged together.
GROUP_PIECES = 500_000
PIECES_AT_ONCE = 20_000


class PairMerger:
    """Counts the symbols that a vocabulary's merges leave of each pre-token."""

    def __init__(self, model: dict):
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.size = len(self.vocab)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([self.vocab[b] for _, b in pairs], dtype=np.int64)
        keys = left * self.size + right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([self.vocab[a + b] for a, b in pairs], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NO_RANK`` where the pair never merges."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NO_RANK)

    def counts(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        symbols = np.array([self.vocab[c] for w in words for c in (*w[:-1], w[-1] + self.suffix)], dtype=np.int64)
        out, owner = lengths.copy(), np.repeat(np.arange(len(words)), lengths)
        while len(symbols) > 1:
            ranks = np.where(owner[1:] == owner[:-1], self.ranks(symbols[:-1], symbols[1:]), NO_RANK)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[ranks, NO_RANK], starts)
            sizes = np.diff(np.r_[starts, len(symbols)])
            done = lowest == NO_RANK
            out[owner[starts[done]]] = sizes[done]
            if done.all():
                break
            hit = np.r_[(ranks == np.repeat(lowest, sizes)[:-1]) & (ranks != NO_RANK), False]
            # Where a pair overlaps itself, as in "aaa", the leftmost place merges first.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
            hit &= (place - run_start) % 2 == 0
            symbols[hit] = self.merged[ranks[np.flatnonzero(hit)]]
            keep = ~np.r_[False, hit[:-1]] & ~np.repeat(done, sizes)
            symbols, owner = symbols[keep], owner[keep]
        else:
            out[owner] = 1
        return out


class TokenCounter:
    """Counts tokens of texts as the tokenizer file's own library would return them."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec, library = json.loads(definition), Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.merger = PairMerger(spec["model"])
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pieces: dict[bytes, int] = {}
        self.words: dict[str, int] = {}

    def learn(self, pieces: list[bytes]) -> None:
        """Adds the counts of new pieces of text, none of which holds an ASCII blank."""
        counts, parts, owner = np.zeros(len(pieces), dtype=np.int64), [], []
        for i, piece in enumerate(pieces):
            text = piece.decode("utf-8")
            found = self.special.findall(text) if self.special else []
            counts[i] = len(found)
            for part in self.special.split(text) if found else [text]:
                if part:
                    parts.append(part)
                    owner.append(i)
        # One by one, since parts may hold blanks beyond ASCII and could not be told apart once joined.
        plain = [self.normalizer.normalize_str(part) for part in parts]
        ends = np.cumsum([len(p) + 1 for p in plain])
        split = self.splitter.pre_tokenize_str(" ".join(plain)) if parts else []
        fresh = list({word for word, _ in split} - self.words.keys())
        if fresh:
            self.words.update(zip(fresh, self.merger.counts(fresh).tolist(), strict=True))
        if split:
            part_of = np.searchsorted(ends, [start for _, (start, _) in split], side="right")
            np.add.at(counts, np.array(owner)[part_of], [self.words[word] for word, _ in split])
        self.pieces.update(zip(pieces, counts.tolist(), strict=True))

    def __call__(self, texts: list[list[bytes]]) -> list[int]:
        """Token counts of texts that were cut at blanks; what is new in them is merged together."""
        if len(self.pieces) > KEPT_PIECES or len(self.words) > KEPT_PIECES:
            self.pieces, self.words = {}, {}
        fresh = list(set(chain.from_iterable(texts)) - self.pieces.keys())
        for at in range(0, len(fresh), PIECES_AT_ONCE):
            self.learn(fresh[at : at + PIECES_AT_ONCE])
        return [sum(map(self.pieces.__getitem__, pieces)) for pieces in texts]

    def count_all(self, texts: Iterable[str | None]) -> Iterator[int]:
        """Token counts of any number of texts, taken in groups of a bounded number of pieces."""
        group, size = [], 0
        for text in texts:
            group.append((text or "").encode("utf-8").split())
            size += len(group[-1])
            if size >= GROUP_PIECES:
                yield from self(group)
                group, size = [], 0
        yield from self(group)


def token_counter(tokenizer_file: str) -> Callable[[Column], Column]:
    """Column function that gives the number of tokens of a text column.

    The file describes a byte-pair encoding whose pre-tokenizer drops white space. Special
    strings inside a text count as the single token the file makes of them; no begin, end
    or padding tokens are added and nothing is cut off.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(definition)
        for texts in batches:
            yield pd.Series(list(counter.count_all(texts)), dtype="int64")

    return counted


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_tokens`` and whether they exceed ``limit``.

    Null texts count as empty: no bytes, no tokens. Repeated rows each keep their row, other
    columns are ignored whatever their names, and an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), token_counter(tokenizer_file)(text).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
