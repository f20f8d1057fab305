"""Applies the operators of this package to the tables of a folder, with production parameters."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.llm import (
    byte_bpe,
    credentials,
    fill_in_middle,
    fingerprints,
    neighbours,
    packing,
    passages,
    quality,
    ranked_search,
    similarity_join,
    text_rules,
    topk_search,
    toxicity,
    url_rules,
)
from sessioncast.sources.tables import read_table

URL_RULES = (
    url_rules.UrlRule("com", "/", "allow"),
    url_rules.UrlRule("example.com", "/en/", "block"),
    url_rules.UrlRule("www.example.com", "/en/", "allow"),
    url_rules.UrlRule("net", "/es/", "block"),
    url_rules.UrlRule("net", "/fr/", "block"),
)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def byte_bpe_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digests of every document's byte-level BPE tokens, and of the bytes they decode to."""
    return byte_bpe.token_digests(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and by which rule."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).drop("url")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten others with the highest inner products."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return topk_search.top_k_search(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are.

    The copy's last quarter is replaced by as much of the next document's beginning.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known: dict[str, object] = {}

        def of(text: str):
            if text not in known:
                known[text] = fingerprints.fingerprint(text)
            return known[text]

        out = []
        for doc_id, text, following in rows.itertuples(index=False):
            quarter = len(text) // 4
            edited = text[: len(text) - quarter] + following[:quarter]
            own, changed = of(text), fingerprints.fingerprint(edited)
            out.append((
                doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprints.to_text(own), fingerprints.to_text(changed),
                fingerprints.resemblance(own, changed), fingerprints.resemblance(own, of(following)),
            ))
        return pd.DataFrame(out, columns=names)

    schema = "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [column.split()[0] for column in schema.split(", ")]
    docs = read_table(spark, tables_dir, "documents")
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    return neighbours.with_next(docs, compare, schema, partitions).withColumn("doc_id", F.col("doc_id").cast("long"))


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the others are held out."""
    statistics = quality.document_statistics(read_table(spark, tables_dir, "documents"))
    labels = read_table(spark, tables_dir, "labels").where(_fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit_quality(statistics.join(labels, "doc_id"))
    scored = quality.score_quality(statistics, model)
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the others are held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_fold(4) != 2).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text", "lang"), toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "is_toxic")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more over five-word shingles."""
    return similarity_join.similar_documents(read_table(spark, tables_dir, "documents"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credential candidates in all documents, masked, with the forest's verdict."""
    found = credentials.find_secrets(read_table(spark, tables_dir, "documents"))
    shown = F.least(F.lit(4), F.floor(F.length("candidate") / 4)).cast("int")  # at most a quarter
    masked = F.concat(F.left("candidate", shown), F.lit("..."))
    return found.select("doc_id", "start", "length", masked.alias("masked"), "score", "is_secret")


def kept_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document earlier ones repeat in strings of 50 bytes, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every document reads like text of its language, with the counts behind the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return text_rules.judge_texts(docs, text_rules.language_references(docs)).drop("lang", "text")


def fill_in_middle_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digests = F.sha2("output", 256).alias("output_sha256"), F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find benchmark text in the corpus."""
    return ranked_search.ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
