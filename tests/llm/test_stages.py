"""The fingerprint job against a brute-force version, and each stage of the corpus pipeline that keeps documents on its own."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from sessioncast.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: dict[int, str | None]):
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("aeioustnrl", k=6)) for _ in range(n))


def likeness(a: str, b: str) -> float:
    """Jaccard similarity of all runs of eight characters."""
    a, b = ({(x[i : i + min(8, len(x))]) for i in range(max(len(x) - 7, min(len(x), 1)))} for x in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_fingerprint_job_matches_brute_force(spark, tmp_path):
    rng = random.Random(8)
    texts = {9: sentence(rng, 8), 2: None, 4: "", 11: "é", 5: "three é wörds 🙂", 7: sentence(rng, 900), 2**60 + 1: sentence(rng, 7)}
    texts[8] = texts[7]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row["doc_id"]: row for row in jobs.fingerprint_likeness(spark, str(tmp_path)).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for doc_id, following in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, after, row = texts[doc_id] or "", texts[following] or "", found[doc_id]
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        within = 0.15 if len(text) > 1000 or len(after) > 1000 else 1e-9  # few shingles are all kept, so the estimate is exact
        assert row["near_edited"] == pytest.approx(likeness(text, edited), abs=within)
        assert row["near_next"] == pytest.approx(likeness(text, after), abs=within)
    assert found[7]["fingerprint"] == found[8]["fingerprint"] and found[7]["near_next"] == 1


def test_near_copies_leave_one_document_of_each_group(spark):
    rng = random.Random(4)
    base, other = sentence(rng, 80), sentence(rng, 60)
    docs = documents(spark, {6: base, 3: f"{base} end", 8: f"start {base}", 5: other, 1: None, 2: ""})
    docs = docs.union(docs.where("doc_id = 5"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [1, 2, 3, 5]


def test_near_copies_move_texts_once(spark, tmp_path):
    rng = random.Random(4)
    documents(spark, {i: sentence(rng, 30) for i in range(20)}).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = corpus_pipeline.drop_near_copies(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(doc_id#" in plan and not re.search(r"hashpartitioning\(doc_id#\w+, _text#", plan)


def test_passages_are_cut_from_later_documents_only(spark):
    rng = random.Random(6)
    passage, own = sentence(rng, 60), [sentence(rng, 30) for _ in range(3)]
    docs = documents(spark, {1: f"{own[0]}\n{passage}", 2: f"{passage}\n{own[1]}", 3: own[2], 4: None})
    rows = {row["doc_id"]: row for row in corpus_pipeline.cut_repeated_passages(spark, docs, "").select(docs.columns).collect()}
    assert {i: rows[i]["text"] for i in (1, 2, 3, 4)} == {1: f"{own[0]}\n{passage}", 2: f"\n{own[1]}", 3: own[2], 4: None}
    assert rows[2]["n_chars"] == len(own[1]) + 1


def test_masking_changes_texts_with_credentials_only(spark):
    rng = random.Random(2)
    key = "".join(rng.choices("0123456789abcdef", k=40))  # made up for this test
    plain = {i: sentence(rng, 12) for i in range(10, 40)}
    docs = documents(spark, {1: f'api_key = "{key}"', 2: None, 3: "", **plain})
    rows = {row["doc_id"]: row["text"] for row in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert key not in rows.pop(1)
    assert rows == {2: None, 3: "", **plain}
