"""The rows that every pipeline stage and the stored queries return. All texts here are made up."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_corpus import prose
from tripwise.llm import queries, simhash

MENU = "home | about | contact"
PASSAGE = prose(9000, 30)


def save(spark, root, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture()
def root(spark, scratch):
    """400 clean documents under a menu, 100 with an insult, three copies of document 49 and one with a benchmark passage."""
    texts = {i: f"{MENU}\n{prose(i, 20 + i % 50)}" for i in range(400)}
    texts |= {i: f"{MENU}\n{prose(i, 40)} you grumbler" for i in range(400, 500)}
    texts |= {i: texts[49] for i in (500, 501, 502)} | {510: f"{prose(510, 9)} {PASSAGE}", 511: None}
    rows = [(i, t, "en", ["a", "b", "c"][i % 3], len(t or "")) for i, t in texts.items()]
    save(spark, scratch, "documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    save(spark, scratch, "labels", [(i, 1, int(i >= 400)) for i in range(500)], "doc_id long, quality int, toxic int")
    save(spark, scratch, "benchmark", [(1, PASSAGE), (22, "none of this occurs")], "item_id long, text string")
    return scratch


def test_every_stage_keeps_what_it_should(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, []
    clean = set(range(400))
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        kept.append(docs.collect())
        assert docs.columns == columns
    toxicity, lines, copies, benchmark, mix = ({r["doc_id"]: r for r in rows} for rows in kept)
    assert set(toxicity) == set(lines) == clean | {500, 501, 502, 510, 511}
    assert all(MENU in toxicity[i]["text"] and lines[i]["text"] == prose(i, 20 + i % 50) for i in clean)
    assert all(r["n_chars"] == len(r["text"]) for r in lines.values() if r["text"] is not None)
    assert set(copies) == clean | {510, 511} and set(benchmark) == clean | {511}
    sizes, taken = Counter(), Counter()
    for row in kept[3]:
        sizes[row["source"]] += len((row["text"] or "").split())
    for row in kept[4]:
        taken[row["source"]] += len((row["text"] or "").split())
    # The first source stops at twice its words, and the others share the rest two to one.
    total = 1.5 * sum(sizes.values())
    want = {"a": 2 * sizes["a"], "b": (total - 2 * sizes["a"]) * 2 / 3, "c": (total - 2 * sizes["a"]) / 3}
    assert all(abs(taken[s] - want[s]) <= 70 for s in want) and max(Counter(r["doc_id"] for r in kept[4]).values()) == 2
    assert set(mix) <= set(benchmark)
    assert sorted(map(str, corpus_pipeline.run(spark, root).collect())) == sorted(map(str, kept[4]))


def test_queries_derive_their_digests(spark, root):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    groups = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_groups(spark, root).collect()}
    assert {i: f for i, (f, _) in groups.items()} == {i: f"{simhash.fingerprint(t, 3):016x}" for i, t in texts.items()}
    assert {groups[i][1] for i in (49, 500, 501, 502)} == {49}

    found = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_contamination(spark, root).collect()}
    assert found[510] == (39, 30, 1, hashlib.sha256(b"1").hexdigest(), True)
    assert found[511] == (0, 0, 0, hashlib.sha256(b"").hexdigest(), False)

    left = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_byte_strings(spark, root).collect()}
    size = len(texts[49].encode())
    assert size >= 200 and left[49] == left[500] == left[502] == (size, size, 1, hashlib.sha256(b"").hexdigest())
    assert left[3] == (len(texts[3].encode()), 0, 0, hashlib.sha256(texts[3].encode()).hexdigest())

    mix = queries.source_mix(spark, root).collect()
    assert len(mix) == len(texts) and all(r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in mix)
