"""Turns raw documents into packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages that earlier documents
have too are cut out, credentials are masked, and what is left is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import credentials, packing, passages, similarity_join, toxicity
from sessioncast.llm.jobs import tokenizer_path
from sessioncast.sources.tables import job_dir, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the threshold of their language; the table ``labels`` teaches the classifier."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    known = read_table(spark, tables_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(known, labels)).where("not is_toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group; of repeated rows one. Rows without doc_id stay.

    Other texts under the doc_id of a near copy stay too.
    """
    digest = F.xxhash64("text")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count_distinct(digest).alias("texts")).where("texts > 1")
    groups = similarity_join.similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct().join(repeated, "doc_id", "left_anti")
    kept = docs.join(copies, "doc_id", "left_anti")  # leaves rows dealt by doc_id, so that texts are moved once
    return kept.withColumn("_text", digest).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that earlier ones have; a text may end up empty."""
    kept = passages.remove_repeated_passages(docs, as_text=True)
    return _with_text(kept, F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    clean = credentials.redact_secrets(docs, credentials.find_secrets(docs))
    return _with_text(clean, F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and their places in sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


def _with_text(docs: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        path = job_dir(spark, "corpus", fresh=True)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
