"""Corpus operators against plain loops over random small tables. All texts and turns are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tripwise.llm import chat, lines, toxicity, urls

RULES = {"net/": "block", "a.net/en/": "allow", "b.com/de/": "block", "org/fr/": "allow", "a.net/en/x": "block"}


def test_batch_scores_sum_every_pair_of_terms():
    random_ = np.random.default_rng(3)
    slots = np.array([2, 5, 7, 11], dtype=np.int32)
    model = toxicity.FactorizationMachine(slots, 0.3, random_.normal(size=4), random_.normal(size=(4, 3)))
    texts = [[], [1], [5], [2, 5, 6, 11, 90], [2, 5, 7, 11]]
    for text, score in zip(texts, model.score([np.array(t, dtype=np.int32) for t in texts]), strict=True):
        at = [slots.tolist().index(s) for s in text if s in slots]
        margin = 0.3 + sum(model.weights[i] for i in at) + sum(model.factors[i] @ model.factors[j] for i, j in combinations(at, 2))
        assert np.isclose(score, 1 / (1 + np.exp(-margin))), text
    empty = toxicity.FactorizationMachine(slots[:0], 0.0, np.zeros(0), np.zeros((0, 3)))
    assert empty.score([np.array([1], dtype=np.int32)]).tolist() == [0.5] and len(model.score([])) == 0


def test_conversations_that_begin_another_are_left_out(spark):
    pick = random.Random(4)
    talks = {conv: [(pick.choice(["user", "bot"]), pick.choice(["yes", "no", None])) for _ in range(pick.randint(1, 5))] for conv in range(200)}
    rows = [(conv, at, *turn) for conv, talk in talks.items() for at, turn in enumerate(talk)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    want = {
        conv for conv, talk in talks.items()
        if not any(other[: len(talk)] == talk and (len(other) > len(talk) or of < conv) for of, other in talks.items())
    }
    assert {r["conv_id"] for r in chat.render_conversations(frame).collect()} == want


def test_hosts_paths_and_rules_of_random_addresses(spark):
    pick = random.Random(5)
    pieces = ["http", "://", "a.NET", "b.com", "x.org", "ba.net", ".", "/", "/en/", "/de/", "/fr/", "/en/x", "?", "#", "\n", "é"]
    addresses = ["".join(pick.choices(pieces, k=pick.randint(1, 7))) for _ in range(1500)]
    addresses += [f"http://{host}{path}1" for host in ("A.net", "w.a.net", "ba.net", "b.com", "org") for path in ("/en/", "/de/", "/fr/", "/en/x", "/EN/")]
    found = urls.judge_urls(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string"), RULES)
    for row in found.collect():
        _, there, rest = addresses[row["page_id"]].partition("://")
        host_end = min(i for i in [*(rest.find(c) for c in "/?#"), len(rest)] if i >= 0)
        path_end = min(i for i in [*(rest.find(c, host_end) for c in "?#"), len(rest)] if i >= 0)
        host, path = (rest[:host_end].replace("NET", "net").replace("A", "a"), rest[host_end:path_end]) if there else ("", "")
        fits = [r for r in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), addresses[row["page_id"]]
        assert rule is None or row["verdict"] == RULES[rule]


def boilerplate(texts: list[str], ratio: float, least: int) -> set[str]:
    """Lines of one site that count as boilerplate."""
    pages = {frozenset(line.strip(" ") for line in t.split("\n")) - {""} for t in texts} - {frozenset()}
    held = Counter(line for page in pages for line in page)
    shared = {line for line, n in held.items() if n > 1 and n > ratio * len(pages) and n >= min(least, len(pages))}
    own = defaultdict(list)
    for page in pages:
        common = page & shared
        for line in common:
            own[line].append(1 - sum(map(len, common)) / sum(map(len, page)))
    return {line for line in shared if (held[line] >= 10 and held[line] * 2 > len(pages)) or np.mean(own[line]) >= 0.5}


def test_boilerplate_of_random_sites(spark):
    pick = random.Random(6)
    rows = []
    for site, pages in (("a", 3), ("b", 40), (None, 150)):
        common = [f"shared {site} {i}" + " word" * pick.randint(0, 6) for i in range(12)]
        for _ in range(pages):
            some = [f"  {c} " if pick.random() < 0.3 else c for c in common if pick.random() < 0.15] + [""] * pick.randint(0, 2)
            some += [f"own {pick.randrange(10**6)}" + " text" * pick.randint(0, 12) for _ in range(pick.randint(0, 4))]
            rows.append((len(rows), site, "\n".join(pick.sample(some, len(some)))))
    frame = spark.createDataFrame(rows, "doc_id long, site string, text string")
    found = {r["doc_id"]: r["text"] for r in lines.drop_site_boilerplate(frame, F.col("site"), max_ratio=0.05).collect()}
    changed = 0
    for site in ("a", "b", None):
        drop = boilerplate([t for _, s, t in rows if s == site], 0.05, 3)
        for doc, _, text in (r for r in rows if r[1] == site):
            kept = "\n".join(line for line in text.split("\n") if line.strip(" ") not in drop)
            assert found[doc] == (kept if kept.strip() else text), doc
            changed += found[doc] != text
    assert changed > 50
