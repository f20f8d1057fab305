"""Ranks all documents for each of many queries by how often and how rarely their terms occur.

One pass over the texts keeps, of each document, its length and its counts of query terms. These
postings are searched in shards. In a shard, each term's list of documents is cut into blocks of
similar documents, and a block is summarised by the highest score of every term in it. No document of
a block can score more for a query than its summary does, so a block is opened only if its summary
reaches the query's tenth best score so far. The result is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.llm.terms import terms
from sessioncast.sources.tables import job_dir

LENGTH_PERCENT = 75  # how much of a term's saturation depends on the document's length
QUERIES_AT_ONCE = 5_000  # each portion of queries takes one pass over the texts
PORTION = 500_000  # postings in a stored row
SHARD = 4_000_000  # postings searched together
PER_BLOCK = 32  # documents in a block, on average
SKETCH = 16  # dimensions in which documents are compared for clustering
SUMMARIES = 4_000_000  # summary values a shard keeps before it starts afresh


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all stretches, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """Documents (``ids``, each with ``sizes`` postings) whose ``terms`` add ``scores`` where a query has them."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, scores: np.ndarray, n_terms: int):
        self.ids, self.sizes, self.terms, self.scores = ids, sizes, terms, scores
        self.starts = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.listed = np.repeat(np.arange(len(ids)), sizes)[order]
        self.lists = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, scores)
        directions = np.random.default_rng(7).normal(size=(n_terms, SKETCH)).astype(np.float32)
        self.sketch = np.zeros((len(ids), SKETCH), np.float32)
        for at in range(0, len(ids), 2_000):
            own = slice(self.starts[at], self.starts[at] + sizes[at : at + 2_000].sum())
            weighted = directions[terms[own]] * scores[own, None].astype(np.float32)
            self.sketch[at : at + 2_000] = np.add.reduceat(weighted, self.starts[at : at + 2_000] - self.starts[at])
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-9)
        self.blocks: dict[int, tuple] = {}
        self.kept = 0

    def blocks_of(self, term: int) -> tuple[np.ndarray, ...]:
        """A term's documents by block, where each block begins, and the blocks' summaries in the same form."""
        if term not in self.blocks:
            docs = self.listed[self.lists[term] : self.lists[term + 1]]
            centres = np.random.default_rng(term).permutation(docs)[: -(-len(docs) // PER_BLOCK)]
            block = np.concatenate([(self.sketch[docs[at : at + 10_000]] @ self.sketch[centres].T).argmax(1) for at in range(0, len(docs), 10_000)])
            docs, block = docs[np.argsort(block, kind="stable")], np.sort(block)
            heads = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
            number = np.cumsum(np.append(False, block[1:] != block[:-1]))
            found = stretches(self.starts[docs], self.sizes[docs])
            keys = np.repeat(number, self.sizes[docs]) * len(self.highest) + self.terms[found]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            highest = np.maximum.reduceat(self.scores[found][order], new)
            begins = np.searchsorted(keys[new], np.arange(len(heads)) * len(self.highest))
            if self.kept + len(new) > SUMMARIES:
                self.blocks, self.kept = {}, 0
            self.kept += len(new)
            self.blocks[term] = docs, np.append(heads, len(docs)), (keys[new] % len(self.highest)).astype(np.int32), highest, begins
        return self.blocks[term]

    def best(self, query: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best, ties to the smaller id. ``query`` counts its terms."""
        weights = np.zeros(len(self.highest), np.int64)
        weights[[*query]] = [*query.values()]
        # Whoever is in none of the lists before has at most ``rest`` to gain.
        order = sorted((term for term in query if self.highest[term]), key=lambda term: -self.highest[term] * query[term])
        rest = np.cumsum([self.highest[term] * query[term] for term in reversed(order)])[::-1]
        seen = np.zeros(len(self.ids), bool)
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for term, most in zip(order, rest, strict=True):
            least = scores[-1] if len(scores) == k else 1
            if most < least:
                break
            members, heads, of_terms, highest, begins = self.blocks_of(term)
            bounds = np.add.reduceat(weights[of_terms] * highest, begins)
            left = np.argsort(-bounds, kind="stable")
            width = 4
            while len(left):
                left = left[bounds[left] >= least]
                opened, left, width = left[:width], left[width:], width * 4
                new = members[stretches(heads[opened], heads[opened + 1] - heads[opened])]
                new = new[~seen[new]]
                if not len(new):
                    continue
                seen[new] = True
                found = stretches(self.starts[new], self.sizes[new])
                gained = np.add.reduceat(weights[self.terms[found]] * self.scores[found], np.cumsum(self.sizes[new]) - self.sizes[new])
                docs, scores = np.append(docs, new), np.append(scores, gained)
                first = np.lexsort((self.ids[docs], -scores))[:k]
                docs, scores = docs[first], scores[first]
                least = scores[-1] if len(scores) == k else 1
        return docs[scores > 0], scores[scores > 0]


def query_postings(docs: DataFrame, known: dict[bytes, int], path: str) -> None:
    """Stores lengths and counts of ``known`` terms of all documents, many to a row."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = terms(text.encode("utf-8", "surrogatepass"))
                if not words:
                    continue
                found = np.fromiter(map(known.get, words, repeat(-1)), np.int32, len(words))
                distinct, counts = np.unique(found[found >= 0], return_counts=True)
                rows.append((doc_id, len(words), distinct, counts))
                size += len(distinct) + 1
                if size >= PORTION:
                    yield packed(rows)
                    rows, size = [], 0
        if rows:
            yield packed(rows)

    def packed(rows: list[tuple]) -> pd.DataFrame:
        ids, lengths, distinct, counts = zip(*rows, strict=True)
        held = np.concatenate(distinct)
        frequencies = np.bincount(held, minlength=len(known))
        return pd.DataFrame([{
            "documents": len(ids), "length": sum(lengths), "frequencies": frequencies[frequencies > 0], "frequent": np.flatnonzero(frequencies),
            "ids": np.array(ids, np.int64).tobytes(), "lengths": np.array(lengths, np.int64).tobytes(), "sizes": np.array([*map(len, distinct)], np.int64).tobytes(),
            "terms": held.astype(np.int32).tobytes(), "counts": np.concatenate(counts).astype(np.int32).tobytes(),
        }])

    schema = "documents long, length long, frequent array<int>, frequencies array<long>, ids binary, lengths binary, sizes binary, terms binary, counts binary"
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    columns = [column.split()[0] for column in schema.split(", ")]
    texts.mapInPandas(lambda batches: (rows[columns] for rows in collect(batches)), schema).write.parquet(path)


def search_portion(docs: DataFrame, queries: Sequence[Sequence[bytes]], k: int) -> DataFrame:
    """``query`` (its position), ``rank``, ``doc_id`` and ``score``."""
    spark = docs.sparkSession
    known = {term: i for i, term in enumerate(sorted({term for query in queries for term in query}))}
    wanted = [Counter(known[term] for term in query) for query in queries]
    path = job_dir(spark, "query_postings", fresh=True)
    query_postings(docs, known, path)
    postings = spark.read.parquet(path)
    total = postings.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).first()
    n, length = total["documents"], total["length"]
    held = postings.select(F.explode(F.arrays_zip("frequent", "frequencies")).alias("of")).groupBy("of.frequent").agg(F.sum("of.frequencies").alias("documents"))
    frequency = dict(held.collect())  # one row for each query term
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * frequency.get(i, 0) + 1))) for i in range(len(known))], np.int64)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                held.append([np.frombuffer(data, kind) for data, kind in zip(row, (np.int64, np.int64, np.int64, np.int32, np.int32), strict=True)])
                size += len(held[-1][3])
                if size >= SHARD:
                    yield answers(held)
                    held, size = [], 0
        if held:
            yield answers(held)

    def answers(held: list[list[np.ndarray]]) -> pd.DataFrame:
        ids, lengths, sizes, of_terms, counts = (np.concatenate(parts) for parts in zip(*held, strict=True))
        share = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * n // length
        scores = weights[of_terms] * (1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * np.repeat(share, sizes)))
        some = sizes > 0
        shard = Shard(ids[some], sizes[some], of_terms, scores, len(known))
        rows = []
        for i, query in enumerate(wanted):
            found, gained = shard.best(query, k)
            rows += zip(repeat(i), ids[some][found].tolist(), gained.tolist())
        return pd.DataFrame(rows, columns=["query", "doc_id", "score"]).astype("int64")

    found = postings.select("ids", "lengths", "sizes", "terms", "counts").mapInPandas(search, "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each row of ``items`` (item_id, text): item_id, rank, doc_id and score.

    A term weighs more the fewer documents hold it; more occurrences in a document add less and less, and
    less in long documents. Only scores above 0 count, ties go to the smaller doc_id. Items and documents
    without text or without terms find nothing and are not found. Documents without doc_id are left out;
    rows that repeat an id rank each. Other columns are ignored.

    The items come to the driver ``QUERIES_AT_ONCE`` at a time.
    """
    results = None
    kind = items.schema["item_id"].dataType.simpleString()

    def answered(portion: list[tuple]) -> DataFrame:
        found = search_portion(docs, [query for _, query in portion], k)
        names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(portion)], f"query long, item_id {kind}")
        return found.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int"), "doc_id", "score")

    portion: list[tuple] = []
    for item_id, text in items.select("item_id", F.coalesce("text", F.lit(""))).toLocalIterator():
        portion.append((item_id, terms(text.encode("utf-8", "surrogatepass"))))
        if len(portion) == QUERIES_AT_ONCE:
            results = answered(portion) if results is None else results.union(answered(portion))
            portion = []
    if portion or results is None:
        results = answered(portion) if results is None else results.union(answered(portion))
    return results
