"""Ranked search against scores of every document, with any size of shards and portions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sessioncast.llm import ranked_search


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    held = [(doc_id, Counter(split(text))) for doc_id, text, *_ in docs if doc_id is not None and split(text)]
    total, n = sum(terms.total() for _, terms in held), len(held)
    frequency = Counter(term for _, terms in held for term in terms)
    found = set()
    for item_id, text in items:
        scores = []
        for doc_id, terms in held:
            m = 25 + 75 * terms.total() * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) for t in split(text)}
            score = sum(weight[t] * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * m)) for t in split(text))
            scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0}
    return found


@pytest.fixture(scope="module")
def tables() -> tuple[list[tuple], list[tuple]]:
    """Invented documents with common and rare words, copies, ties and odd rows; items taken from some of them."""
    rng = random.Random(12)
    words = ["".join(rng.choices("aeiourstnlÄé9", k=rng.randint(1, 6))) for _ in range(500)]
    docs = [(5 * i, " ".join(words[min(int(rng.expovariate(0.02)), 499)] for _ in range(rng.randint(1, 80))), "extra") for i in range(900)]
    docs += [(10_000 + i, docs[3][1].upper(), None) for i in range(40)]
    docs += [(2**60, None, None), (2**60 + 1, "", None), (2**60 + 2, "-- !", None), (2**60 + 3, "Ära é", None), (None, docs[0][1], None), (2**60 + 4, "es " * 100_000, None)]
    items = [(i, " ".join(docs[7 * i][1].split()[:20])) for i in range(30)] + [(100, None), (101, "?"), (102, "nowhere"), (103, "es es ES"), (104, docs[3][1])]
    return docs, items


@pytest.mark.parametrize("sizes", [{}, {"PORTION": 300, "SHARD": 2000, "PER_BLOCK": 4, "QUERIES_AT_ONCE": 12, "SUMMARIES": 500}])
def test_matches_scores_of_all_documents(spark, monkeypatch, tables, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = tables
    rows = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = [tuple(row) for row in ranked_search.ranked_search(rows, asked, 10).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(docs, items, 10)
    assert ranked_search.ranked_search(rows.limit(0), asked).count() == ranked_search.ranked_search(rows, asked.limit(0)).count() == 0


def test_blocks_below_the_bound_stay_closed():
    """Two kinds of documents share a common term; a query on one kind never opens the other kind's blocks."""
    ids = np.arange(400)
    terms = np.column_stack([np.zeros(400, int), 1 + ids % 2]).ravel()
    shard = ranked_search.Shard(ids, np.full(400, 2), terms, np.where(terms == 0, 5, 100), 3)
    members, heads, of_terms, highest, begins = shard.blocks_of(0)
    weights = np.array([1, 1, 0])
    bounds = np.add.reduceat(weights[of_terms] * highest, begins)
    assert sorted(set(bounds.tolist())) == [5, 105]
    docs, scores = shard.best({0: 1, 1: 1}, 10)
    assert docs.tolist() == list(range(0, 20, 2)) and set(scores.tolist()) == {105}
