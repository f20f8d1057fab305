"""Exact top-k inner products over a bit-sliced index.

Vectors become integers. A block of rows keeps each attribute as bitmaps, one for each of its leading
bits. A query's scores for a whole block are sums of such bitmaps, added 64 rows at a time with
bitwise carries. The best rows are found from the most significant slice downward. As the bits
left out can move a score by a known amount at most, rows within that distance of the k-th best are
scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
KEPT_BITS = 8


def bitmap(flags: np.ndarray) -> np.ndarray:
    """64 flags to a word along the last axis."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    width = -(-packed.shape[-1] // 8) * 8
    return np.ascontiguousarray(np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, width - packed.shape[-1])])).view("<u8")


def add_slices(by_power: dict[int, np.ndarray]) -> list[np.ndarray]:
    """Adds bitmaps of weight 2**power; returns the slices of the sums, the least significant first."""
    total, power, words = [], 0, next(iter(by_power.values())).shape[1]
    by_power = dict(by_power)
    while by_power:
        maps = by_power.pop(power, np.zeros((0, words), np.uint64))
        carried = [by_power.pop(power + 1)] if power + 1 in by_power else []
        while len(maps) > 1:
            thirds = -(-len(maps) // 3)
            maps = np.concatenate([maps, np.zeros((thirds * 3 - len(maps), words), np.uint64)])
            a, b, c = maps[:thirds], maps[thirds : 2 * thirds], maps[2 * thirds :]
            either = a ^ b
            carried.append((a & b) | (c & either))
            maps = either ^ c
        total.append(maps[0] if len(maps) else np.zeros(words, np.uint64))
        if carried:
            by_power[power + 1] = np.concatenate(carried)
        power += 1
    return total


def kth_largest(slices: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest value among ``rows``, decided from the most significant slice downward."""
    value = 0
    for power in range(len(slices) - 1, -1, -1):
        ones = rows & slices[power]
        if (n := int(np.bitwise_count(ones).sum())) >= k:
            rows, value = ones, value | 1 << power
        else:
            k, rows = k - n, rows & ~slices[power]
    return value


def at_least(slices: list[np.ndarray], rows: np.ndarray, bound: int) -> np.ndarray:
    """Positions of those ``rows`` whose value is ``bound`` or more."""
    above = np.zeros_like(rows)
    if bound > 0:
        for power in range(max(len(slices), bound.bit_length()) - 1, -1, -1):
            ones = slices[power] if power < len(slices) else np.zeros_like(rows)
            if bound >> power & 1:
                rows = rows & ones
            else:
                above |= rows & ones
                rows = rows & ~ones
    return np.flatnonzero(np.unpackbits((above | rows).view(np.uint8), bitorder="little"))


class BitSlicedIndex:
    """Integer vectors of one block, as rows and as bitmaps of their leading bits."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, kept_bits: int = KEPT_BITS):
        self.ids, self.values = ids, values
        self.least = values.min(0)
        self.dropped = max(int((values.max(0) - self.least).max()).bit_length() - kept_bits, 0)
        kept = (values - self.least) >> self.dropped
        self.bits = max(int(kept.max()).bit_length(), 1)
        self.slices = np.stack([bitmap(((kept >> bit) & 1).T.astype(bool)) for bit in range(self.bits)])  # bit, attribute, word
        self.rows = bitmap(np.ones(len(ids), bool))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but the query's own; ties go to smaller ids."""
        own = np.flatnonzero(self.ids == query_id)
        rows = self.rows & ~bitmap(np.isin(np.arange(len(self.ids)), own)) if len(own) else self.rows
        candidates = len(self.ids) - len(own)
        if candidates > k and query.any():
            size, negative = np.abs(query), query < 0
            by_power: dict[int, list[np.ndarray]] = {}
            for bit in range(self.bits):
                maps = np.where(negative[:, None], ~self.slices[bit], self.slices[bit])  # a negative weight counts what is missing
                for power in range(int(size.max()).bit_length()):
                    if (holds := (size >> power & 1).astype(bool)).any():
                        by_power.setdefault(bit + power, []).append(maps[holds])
            slices = add_slices({power: np.concatenate(maps) for power, maps in by_power.items()})
            slack = int(size.sum()) if self.dropped else 0  # a dropped rest is less than one unit of each attribute
            at = at_least(slices, rows, kth_largest(slices, rows, k) - slack)
        else:
            at = np.setdiff1d(np.arange(len(self.ids)), own)
        scores = self.values[at] @ query
        best = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at][best], scores[best]


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; each component x counts as floor(scale * x). Rows with a null
    id, a null or empty vector or any null or non-finite component take no part. Shorter vectors count
    as ending in zeros. A repeated row is a candidate each time; a query id that occurs more than once
    is asked once, with the smallest of its vectors. Scores are exact within 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & usable).select("vec_id", whole.alias("vector"))
    asked = queries.where(F.col("vec_id").isNotNull() & usable).groupBy("vec_id").agg(F.min(whole).alias("vector"))
    blocks = -(-rows.count() // rows_per_block) or 1
    # Each block's rows come first, then every query; a task reads its blocks as a stream.
    dealt = rows.select(F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "vec_id", "vector")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    dealt = dealt.union(asked.select(everywhere, F.lit(1), "vec_id", "vector"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, index, block = [], None, None
        for batch in batches:
            for (own, asks), part in batch.groupby(["block", "asks"], sort=True):
                if own != block:
                    held, index, block = [], None, own
                if not asks:
                    held.append(part)
                    continue
                if index is None and held:
                    found = pd.concat(held)
                    index = BitSlicedIndex(found["vec_id"].to_numpy(), padded(found["vector"]))
                if index is None:
                    continue
                width = index.values.shape[1]
                for query_id, query in zip(part["vec_id"], padded(part["vector"], width)[:, :width], strict=True):
                    ids, scores = index.search(query_id, query, k)
                    yield pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores})

    found = dealt.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def padded(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Equally long rows, filled up with zeros."""
    width = max(width, *map(len, vectors))
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out
