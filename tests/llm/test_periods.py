"""Runs of repeated words against brute force. All texts here are made up."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripwise.llm import periods


def all_runs(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    """Every maximal run, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            run = words[start : start + length]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if at > start and length >= max(min_length, min_periods * period) and not smaller:
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda run: (run[0], run[2]))


piece = st.tuples(st.lists(st.sampled_from([b"a", b"b", b"c"]), min_size=1, max_size=9), st.integers(1, 6))
text = st.lists(piece, max_size=5).map(lambda pieces: [w for words, times in pieces for w in words * times])


@settings(max_examples=300, deadline=None)
@given(st.lists(text, min_size=1, max_size=4), st.sampled_from([(3, 3), (8, 3), (10, 4)]))
def test_runs_match_brute_force(texts, least):
    runs, firsts = periods.runs_of_texts(texts, *least)
    found = [[tuple(r) for r in runs[a:b].tolist()] for a, b in zip(firsts, firsts[1:], strict=False)]
    assert found == [all_runs(words, *least) for words in texts]


def test_two_periods_are_no_run():
    with pytest.raises(ValueError):
        periods.runs_of_texts([[b"a"]], 3, 2)


def test_documents_lose_their_repeats(spark):
    pick = random.Random(4)
    prose = [f"w{pick.randrange(10**9)}" for _ in range(5000)]
    texts = [
        None, "", " \n", "a " * 24, "a " * 23, "x " + "one two\tthree\n" * 10 + "one y", " ".join(prose),
        " ".join(prose[:4000] * 3), "a " * 30 + "b c " * 15,
    ]
    rows = [(i, t, 1, "z") for i, t in enumerate(texts)] + [(3, texts[3], 1, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, start string").repartition(3)
    result = periods.with_periodic_runs(docs)
    assert result.columns == ["doc_id", "text", "runs", "start", "collapsed"]
    rows = result.withColumn("top", periods.most_repeated(result["runs"])).collect()
    assert len(rows) == 10
    found = {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"], r["top"] and tuple(r["top"])) for r in rows}
    assert found[0] == found[1] == found[2] == ([], "", None)
    assert found[3] == ([(0, 24, 1)], "a", (0, 24, 1))
    assert found[4] == ([], " ".join("a" * 23), None)
    assert found[5] == ([(1, 31, 3)], "x one two three y", (1, 31, 3))
    assert found[6] == ([], texts[6], None)
    assert found[7] == ([(0, 12000, 4000)], " ".join(prose[:4000]), (0, 12000, 4000))
    assert found[8] == ([(0, 30, 1), (30, 30, 2)], "a b c", (0, 30, 1))
    assert periods.with_periodic_runs(docs.limit(0)).count() == 0
