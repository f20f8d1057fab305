"""Classifiers by held-out accuracy; URL rules and vector search against plain versions."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from sessioncast.llm import quality, topk_search, toxicity, url_rules
from sessioncast.llm.memory import worker_state


def labelled_texts(spark):
    """Invented texts: rude words make a text toxic, shouting and symbols make it poor."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeiourstnl", k=rng.randint(2, 7))) for _ in range(900)]
    rows = []
    for i in range(2400):
        text = rng.choices(words, k=rng.randint(8, 60))
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["nitwit", "blockhead", "dunces"]))
        rows.append((i, " ".join(text if good else [f"{word.upper()}!!" for word in text]), "en" if i % 2 else None, toxic, good))
    rows += [(3000, None, "en", None, None), (3001, "", "xx", 0, 1), (3001, "", "xx", 0, 1), (None, "text", "en", 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, good int")


def test_toxicity_on_held_out_texts(spark):
    docs = labelled_texts(spark).repartition(4).cache()
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).toPandas()
    held = scored[(scored["doc_id"] % 5 == 0) & scored["toxic"].notna()]
    assert (held["is_toxic"] == (held["toxic"] == 1)).mean() > 0.95
    assert len(scored) == docs.count() and scored["toxicity"].between(0, 1).all()
    empty = docs.limit(0)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels.limit(0))).count() == 0


def test_toxicity_learns_from_all_labelled_texts(spark):
    """Made-up texts with a word of their own each; the words of every text that doesn't calibrate must be learned."""
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.col("id") * 7919).alias("text"), F.lit("en").alias("lang"))
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label")), 50)
    learned = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 3).toPandas()["text"]
    buckets = {toxicity.word_code(word) >> 15 for word in learned}
    moved = np.flatnonzero((model.vectors != toxicity.new_model(3).vectors).any(1))
    assert buckets <= set(moved.tolist())


def test_texts_without_label_stay_where_they_are(spark):
    docs = spark.range(-1000, 19_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    known = docs.where("doc_id % 10 = 0").select("doc_id")
    found = toxicity.likely_labelled(docs, known, 2000)
    ids = {row["doc_id"] for row in found.collect()}
    assert set(range(-1000, 19_000, 10)) <= ids and len(ids) < 5000
    assert "hashpartitioning(doc_id" not in found._jdf.queryExecution().toString()


def test_repeated_ids_learn_from_each_text(spark):
    rows = [(1, "en", b"one", None, False), (1, None, b"two", None, False), (2, "en", b"three", None, True), (None, "en", b"four", None, False), (1, None, None, 1.0, None), (3, None, None, 0.0, None)]
    batches = [pd.DataFrame(part, columns=["doc_id", "lang", "codes", "label", "calibrates"]) for part in (rows[:2], rows[2:])]
    found = pd.concat(toxicity.with_labels(iter(batches)))
    assert found[["doc_id", "codes", "label"]].values.tolist() == [[1, b"one", 1.0], [1, b"two", 1.0]]


def test_few_word_codes_are_held_at_a_time():
    texts = pa.array([f"{i} " + "word " * 2000 for i in range(1000)])
    tracemalloc.start()
    rows = sum(len(part) for part in toxicity.all_codes(iter([texts])))
    coding = tracemalloc.get_traced_memory()[1]
    codes = [toxicity.text_codes("some words " * 1000) for _ in range(1000)]
    before = tracemalloc.get_traced_memory()[0]
    tracemalloc.reset_peak()
    seen = toxicity.bucket_counts(codes)
    counting = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert rows == 1000 and seen.sum() == 2 * 2000 * 1000
    assert coding < texts.nbytes / 2 and counting < sum(part.nbytes for part in codes) / 2


def test_words_met_are_forgotten_before_training():
    toxicity.text_codes("some words")
    assert worker_state.cache_info().currsize == 1
    assert not [*toxicity.with_labels(iter([]))]
    assert worker_state.cache_info().currsize == 0


def test_toxicity_learned_in_shards_on_held_out_texts(spark):
    docs = labelled_texts(spark).where("doc_id < 3000").cache()
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_toxicity(docs, labels, 700)
    again = toxicity.fit_toxicity(docs.repartition(5), labels, 700)
    assert all(np.array_equal(a, b) for a, b in zip(model.parameters(), again.parameters(), strict=True))
    held = toxicity.score_toxicity(docs.where("doc_id % 5 = 0"), model).toPandas()
    assert (held["is_toxic"] == (held["toxic"] == 1)).mean() > 0.95


def test_quality_on_held_out_texts(spark):
    docs = labelled_texts(spark)
    statistics = quality.document_statistics(docs)
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", F.col("good").alias("label"))
    model = quality.fit_quality(statistics.join(labels, "doc_id"))
    scored = quality.score_quality(statistics, model).join(docs.select("doc_id", "good").distinct(), "doc_id").where("doc_id % 5 = 0 and good is not null").toPandas()
    assert ((scored["score"] >= 0.5) == (scored["good"] == 1)).mean() > 0.95
    untaught = quality.fit_quality(statistics.join(labels.limit(0), "doc_id"))
    assert quality.score_quality(statistics, untaught).where("score between 0 and 1").count() == docs.count()


def test_isotonic_pools_neighbours_out_of_order():
    assert quality.isotonic(np.array([0, 1, 0, 1.0]), np.array([1, 1, 3, 1])).tolist() == [0, 0.25, 0.25, 1]


def test_longest_fitting_url_rule_wins(spark):
    rules = [url_rules.UrlRule("com", "/", "allow"), url_rules.UrlRule("a.com", "/x/", "block"), url_rules.UrlRule("a.com", "/x/ok", "allow")]
    cases = {
        "http://WWW.A.com/x/1?q#f": ("www.a.com", "/x/1", "a.com/x/", "block"), "http://a.com/x/okay": ("a.com", "/x/okay", "a.com/x/ok", "allow"),
        "http://ba.com/x/": ("ba.com", "/x/", "com/", "allow"), "http://a.com": ("a.com", "", None, "allow"), "a.com/x/": ("", "", None, "allow"),
        "": ("", "", None, "allow"), None: ("", "", None, "allow"), "x://a.org/x/://b": ("a.org", "/x/://b", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "extra") for url in cases], "url string, rule string")
    assert {row["url"]: (row["host"], row["path"], row["rule"], row["verdict"]) for row in url_rules.judge_urls(pages, rules).collect()} == cases
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_top_k_matches_full_scores(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(0, 0.2, (300, 12)).astype("float32")
    values[50:90] = values[50]  # ties
    rows = [(i, row.tolist()) for i, row in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")]), (904, []), (None, [1.0] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = topk_search.top_k_search(vectors, vectors.where("vec_id % 25 = 0"), rows_per_block=100).toPandas()
    whole = np.floor(values.astype(float) * 1024).astype(int)
    for query in range(0, 300, 25):
        expected = sorted((-int(score), i) for i, score in enumerate(whole @ whole[query]) if i != query)[:10]
        own = found[found["query_id"] == query].sort_values("rank")
        assert list(zip(-own["score"], own["vec_id"], strict=True)) == expected
    assert set(found["query_id"]) == set(range(0, 300, 25))
    assert topk_search.top_k_search(vectors.limit(0), vectors.limit(0)).count() == 0
