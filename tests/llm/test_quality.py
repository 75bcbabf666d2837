"""The byte network on held-out labels. All texts and labels here are made up."""

from __future__ import annotations

import random

import numpy as np

from tripwise.llm import quality

DOCS = "doc_id long, text string, score string, label int, _id int, chunks string"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ba", "ren", "ti", "mo", "sel", "ú"]) for _ in range(pick.randint(1, 4))) for _ in range(words))


def test_chunked_responses_match_a_plain_convolution():
    random_ = np.random.default_rng(2)
    network = quality.ByteNetwork(random_.normal(size=(quality.WIDTH, 256, 3)).astype(np.float32), np.array([0.1, 0.0, -0.2]), random_.normal(size=3), 0.3)
    for length in (0, 1, 255, 256, 257, quality.PLACES_AT_ONCE + 700):
        text = random_.integers(1, 256, length).astype(np.uint8).tobytes()
        padded, pooled = text + bytes(quality.WIDTH), []
        for start in range(0, max(length, 1), quality.CHUNK):
            places = range(start, min(start + quality.CHUNK, max(length, 1)))
            found = np.array([sum(network.tables[o, padded[at + o]] for o in range(quality.WIDTH)) for at in places])
            pooled.append(np.maximum(found.max(axis=0) - network.lows, 0))
        want = 1 / (1 + np.exp(-(np.mean(pooled, axis=0) @ network.weights + network.bias)))
        assert np.allclose(network.score([text])[0], want, atol=1e-5), length


def test_chunks_cover_the_ends_of_a_long_text():
    text = bytes(range(1, 201)) * 40
    chunks = quality.spread_chunks(text, 4)
    assert len(chunks) == 4 and chunks[0] == text[: quality.CHUNK + quality.WIDTH - 1] and text.endswith(chunks[-1])
    assert quality.spread_chunks(b"", 4) == [b""]


def test_junk_is_told_from_prose_on_held_out_texts(spark):
    def junk(i: int) -> str:
        return prose(i, 60).upper().replace(" ", "!! ") if i % 4 else (prose(i, 1) + " ") * 80

    texts = [junk(i) if i % 2 else prose(i, 60) for i in range(900)] + [None, "", prose(1, 40_000)]
    rows = [(i, t, "x", 1, 2, "y") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", "x", 1, 2, "y")], DOCS).repartition(4)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(900)] + [(None, 1), (901, None), (5000, 1), (0, 1)], "doc_id long, quality int")
    found = quality.quality_scores(docs, labels).collect()
    assert len(found) == 905 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    right = [r["predicted"] == (r["doc_id"] % 2 == 0) for r in found if r["held_out"] and r["doc_id"] < 900]
    assert len(right) > 200 and sum(right) >= 0.97 * len(right)
    assert next(r["predicted"] for r in found if r["doc_id"] == 902) == 1


def test_labels_of_one_class_give_one_score(spark):
    docs = spark.createDataFrame([(i, prose(i, 9)) for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    assert len({r["score"] for r in quality.quality_scores(docs, labels).collect()}) == 1
    assert {r["score"] for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
