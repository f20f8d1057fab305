"""Rearranged texts against a version that splits units with a regular expression, and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

from sessioncast.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def brute(doc_id: int, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_matches_regular_expression_and_restores(spark):
    rng = random.Random(9)
    pieces = ["a", "bé", " ", "  ", "\n", "\x0b", "\x85", "😀", "<", "S>", "word " * 90, "x" * 700]
    texts = ["".join(rng.choices(pieces, k=rng.choice([0, 1, 3, 20, 200]))) for _ in range(400)]
    texts += ["a <S> b"] * 6 + [" "] * 6 + ["long text " * 300_000] * 6 + ["x" * 3_000_000] * 4 + ["<S"] * 8
    rows = [(2**60 + i, text, "extra") for i, text in enumerate(texts)] + [(7, None, None), (None, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(4)
    found = fim.fill_in_middle(docs).withColumn("again", fim.restored()).collect()
    assert len(found) == len(rows)
    for row in found:
        text = row["text"] or ""
        expected = brute(row["doc_id"], text) if row["doc_id"] is not None else (3, "plain", None, None, text)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == expected
        assert row["again"] == text
    assert {row["form"] for row in found} == {"plain", "spm", "psm"}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_passages_give_the_same_chunks():
    passage = bytes(random.Random(1).choices(range(97, 123), k=5000))
    chunks = []
    for before in (b"", b"something else " * 20):
        data = before + passage
        ends = fim.chunk_ends(data).tolist()
        chunks.append({data[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)})
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 1 > 5
