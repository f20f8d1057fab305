"""Deals packed hashes out to buckets in rounds, so that every row sent holds a fair amount of data.

Each portion of text sends one row to every bucket that it has something for. With one round the rows
would grow with the square of the corpus, as both portions and buckets do. A round therefore splits by at
most eight bits; what has come together in a bucket is then split further in the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CHARACTERS = 5_000_000  # of text for each bucket
ROUND_BITS = 8
HELD = 32_000_000  # packed bytes that a task splits at a time


def round_bits(partitions: int, characters: int) -> list[int]:
    """Bits by which each round splits, for a corpus of so many characters."""
    bits = max(partitions, characters // CHARACTERS, 2).bit_length() - 1
    bits += 1 << bits < max(partitions, characters // CHARACTERS)
    rounds = -(-bits // ROUND_BITS)
    return [bits // rounds + (i < bits % rounds) for i in range(rounds)]


def digits(hashes: np.ndarray, bits: int, nth: int) -> np.ndarray:
    """Where 32-bit hashes go in round ``nth``; other rounds split them differently."""
    mixed = (hashes.astype(np.uint64) + np.uint64(nth)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def bucket_slices(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each bucket in a sorted array with its stretch."""
    heads = [*np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]).tolist(), len(bucket)]
    return ((int(bucket[a]), slice(a, b)) for a, b in zip(heads[:-1], heads[1:], strict=True))


def split_further(rows: DataFrame, rounds: list[int], split: Callable[[pd.DataFrame, int, int], pd.DataFrame]) -> DataFrame:
    """Sends packed ``rows`` through the rounds after the first. ``split`` gets rows, bits and the round's number."""
    schema = rows.schema
    for nth, bits in enumerate(rounds[1:], 1):

        def resplit(batches: Iterator[pd.DataFrame], bits: int = bits, nth: int = nth) -> Iterator[pd.DataFrame]:
            held, size = [], 0
            for batch in batches:
                for at in range(len(batch)):
                    row = batch[at : at + 1]
                    held.append(row)
                    size += sum(len(value) for value in row.iloc[0] if isinstance(value, bytes))
                    if size >= HELD:
                        yield split(pd.concat(held), bits, nth)
                        held, size = [], 0
            if held:
                yield split(pd.concat(held), bits, nth)

        rows = rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(resplit, schema)
    return rows
