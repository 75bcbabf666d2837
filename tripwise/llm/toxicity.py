"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words and of their first letters, hashed into a fixed number of
slots. Besides one weight per slot, the machine learns a short vector per slot, and the
product of two vectors is the weight of that pair of terms. So an insult beside the name of
a group can count for more than the two apart, which additive weights cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.lineage import stored

# Maps text bytes to words: A-Z in lower case, ASCII other than letters and digits to blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
SLOTS = 1 << 18
STEM_BYTES = 5
BATCH_ROWS = 256


def term_slots(text: str | None) -> np.ndarray:
    """Sorted distinct slots of a text's words and word beginnings."""
    words = set((text or "").encode("utf-8").translate(WORD_BYTES).split())
    stems = {w[:STEM_BYTES] for w in words}
    found = {crc32(w) % SLOTS for w in words} | {crc32(s, 1) % SLOTS for s in stems}
    return np.array(sorted(found), dtype=np.int32)


@dataclass
class FactorizationMachine:
    """Weights of the slots that tell the classes apart; all other slots weigh nothing."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of the positive class for each text, given by its slots.

        Half the square of a text's summed vectors, less half the sum of their squares, is the
        sum over all pairs, so one sum per text over the rows of a table is enough.
        """
        found = np.concatenate([np.zeros(0, dtype=np.int32), *texts])
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        known = np.isin(found, self.slots)
        table = np.column_stack([self.weights - 0.5 * (self.factors**2).sum(axis=1), self.factors])
        sums = np.zeros((len(texts), table.shape[1]))
        np.add.at(sums, owner[known], table[np.searchsorted(self.slots, found[known])])
        margin = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_slots(sample: DataFrame, count: int) -> np.ndarray:
    """The slots of ``sample(label, slots)`` with the highest chi-squared value against the label.

    Slots seen in fewer than five texts are left out. Only the chosen ones reach the driver.
    """
    totals = sample.agg(F.count("*").alias("texts"), F.sum("label").alias("ones"))
    seen = sample.select("label", F.explode("slots").alias("slot")).groupBy("slot").agg(
        F.count("*").alias("n"), F.sum("label").alias("n_one")
    )
    expected = F.col("n") * F.col("ones") / F.col("texts")
    spread = expected * (1 - F.col("ones") / F.col("texts")) * (1 - F.col("n") / F.col("texts"))
    chi = F.try_divide((F.col("n_one") - expected) ** 2, spread)
    scored = seen.where("n >= 5").join(F.broadcast(totals)).select("slot", chi.alias("chi")).where("chi > 0")
    return np.array(sorted(r["slot"] for r in scored.orderBy(F.desc("chi"), "slot").limit(count).collect()), dtype=np.int32)


def fit(
    slots: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, rank: int = 8, epochs: int = 30, min_steps: int = 2000, decay: float = 2e-4
) -> FactorizationMachine:
    """Trains by Adam on the log loss; each text is the sorted array of the ``slots`` it has.

    Small samples are passed over more often, so that training takes at least ``min_steps``
    steps. Without texts of both classes the result always returns the smoothed share of ones.
    """
    n, ones = len(labels), float(labels.sum())
    bias = float(np.log((ones + 0.5) / (n - ones + 0.5)))
    if ones in (0.0, float(n)) or not len(slots):
        return FactorizationMachine(np.zeros(0, np.int32), bias, np.zeros(0), np.zeros((0, rank)))
    x = np.zeros((n, len(slots)), dtype=np.float32)
    for i, found in enumerate(texts):
        x[i, np.searchsorted(slots, found)] = 1
    random = np.random.default_rng(7)
    params = [np.array([bias]), np.zeros(len(slots)), random.normal(0, 0.01, (len(slots), rank))]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in params]
    step = 0
    for _ in range(max(epochs, min_steps * BATCH_ROWS // n)):
        order = random.permutation(n)
        for at in range(0, n, BATCH_ROWS):
            rows = order[at : at + BATCH_ROWS]
            part, (b, w, v) = x[rows], params
            sums = part @ v
            margin = b[0] + part @ w + 0.5 * (sums**2 - part @ v**2).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) / len(rows)
            by_slot = part.T @ error
            slopes = [np.array([error.sum()]), by_slot + decay * w, part.T @ (error[:, None] * sums) - by_slot[:, None] * v + decay * v]
            step += 1
            for p, slope, moment in zip(params, slopes, moments, strict=True):
                moment[0] += 0.1 * (slope - moment[0])
                moment[1] += 0.001 * (slope**2 - moment[1])
                p -= 0.01 * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(slots, float(params[0][0]), params[1], params[2])


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int = 20_000, features: int = 1024,
    id_col: str = "doc_id", text_col: str = "text",
) -> FactorizationMachine:
    """Trains on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    The bound keeps the training set in the driver's memory: of each sampled text only its
    slots among the ``features`` most telling ones travel there. Rows with a null id or
    label are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
        .where("_id IS NOT NULL AND label IN (0, 1)").orderBy(F.xxhash64("_id"), "_id").limit(max_rows)
    )

    @F.pandas_udf("array<int>")
    def slots_of(texts: pd.Series) -> pd.Series:
        return texts.map(term_slots)

    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")
    sample = stored(sample.select("_id", "label", slots_of("_text").alias("slots")), "labelled-slots")
    slots = telling_slots(sample, features)

    @F.pandas_udf("array<int>")
    def told(found: pd.Series) -> pd.Series:
        return found.map(lambda x: np.intersect1d(x, slots, assume_unique=True))

    rows = sorted(sample.select("_id", "label", told("slots").alias("slots")).collect())
    texts = [np.array(r["slots"], dtype=np.int32) for r in rows]
    return fit(slots, texts, np.array([r["label"] for r in rows], dtype=np.int64))


def toxicity_scorer(model: FactorizationMachine) -> Callable[[Column], Column]:
    """Column function that gives the model's score, 0 to 1, for whole texts; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score([term_slots(t) for t in texts]), dtype="float64")

    return scored


def held_out(id_col: Column) -> Column:
    """True for the fifth of all ids, by the CRC-32 of their text, that training never sees."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` and ``predicted``.

    The model learns ``labels.toxic`` from the documents outside the held-out fifth. Empty
    and null texts get the score of a text without known terms. Repeated rows each keep
    their row; a null id counts as not held out. An empty table gives no rows.
    """
    model = fit_on_labels(docs, labels.where(~held_out(F.col(id_col))), "toxic", id_col=id_col, text_col=text_col)
    scored = docs.select(
        F.col(id_col), F.coalesce(held_out(F.col(id_col)), F.lit(False)).alias("held_out"),
        toxicity_scorer(model)(F.col(text_col)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keeps the documents with a score below 0.5, all columns intact."""
    model = fit_on_labels(docs, labels.where(~held_out(F.col(id_col))), "toxic", id_col=id_col, text_col=text_col)
    return docs.where(toxicity_scorer(model)(F.col(text_col)) < 0.5)
