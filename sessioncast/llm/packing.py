"""Packs tokenised documents into sequences of a fixed length by best-two-fit.

Documents are tokenised, ended by one closing id and cut only where they are longer than a
sequence. How many pieces have each length is all that packing needs to know, and a length never
exceeds the sequence, so the packing itself is decided on that small histogram, for a corpus of any
size. Pieces then find their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.llm.memory import Recent, worker_state
from sessioncast.sources.tables import job_dir

#: White space as tokenizers see it; str.split() also splits at the separators U+001C to U+001F.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Lower-case Latin letters, which normalisation leaves as they are.
PLAIN = re.compile("[a-z\xdf-\xf6\xf8-\xff]+")
#: Byte-level vocabularies write these bytes as the characters from U+0100 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = "".join(chr(256 + UNPRINTABLE.index(byte)) if byte in UNPRINTABLE else chr(byte) for byte in range(256))
#: Marks that may close a word.
MARKS = "!\"#$%&()*+,-./:;=?"


def is_latin(text: str) -> bool:
    """Whether no character is beyond U+00FF."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class WordTokens:
    """Ids of whole texts, for tokenizers in which no token crosses white space."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merged, self.direct, self.folds = self.tokenizer.model.tokenize, False, False
        self.known = Recent(self.ids)
        self.folds = all(self.known[f"Ab{marks}"] == self.known["ab"] + self.known[marks] for marks in (*MARKS, ".***"))
        self.direct = all(self.plain(word) == self.known[word] for word in ("word", "stra\xdfe", "d\xe9j\xe0"))

    def plain(self, word: str) -> bytes:
        """The ids of a word of plain letters, straight from the vocabulary's merges."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.merged(word)]).tobytes()

    def ids(self, word: str) -> bytes:
        """The ids of any word. If the tokenizer splits off punctuation, "word," is put together from
        "word" and ",", which are met far more often."""
        if self.direct and PLAIN.fullmatch(word):
            return self.plain(word)
        core = word.rstrip(MARKS)
        if self.folds and core != word and PLAIN.fullmatch(core[-1:]):
            return self.known[core] + self.known[word[len(core) :]]
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def words(self, text: str) -> list[str]:
        """What to tokenise separately, in lower case if the tokenizer drops case. Special ids such as
        "<|endoftext|>" go by case."""
        if self.folds and "<|" not in text and is_latin(text):
            text = text.lower()
        return WHITE_SPACE.split(text) if any(map(text.__contains__, SEPARATORS)) else text.split()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            yield b"".join(map(self.known.__getitem__, self.words(text)))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece; ``task`` and ``nth`` number the pieces of equal length."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task = worker_state(WordTokens, tokenizer_file), TaskContext.get().partitionId()
        closing, seen = np.array([end_id], "<u4").tobytes(), np.zeros(length + 1, np.int64)
        for part in (batch[at : at + 500] for batch in batches for at in range(0, len(batch), 500)):
            rows = []
            for doc_id, data in zip(part["doc_id"], tokens.encode(part["text"].tolist()), strict=True):
                data += closing
                for piece, start in enumerate(range(0, len(data) // 4, length)):
                    ids = data[start * 4 : (start + length) * 4]
                    n = len(ids) // 4
                    rows.append((doc_id, piece, start, n, zlib.crc32(ids), task, seen[n], *([ids] if with_ids else [])))
                    seen[n] += 1
            yield pd.DataFrame(rows, columns=names)

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, task int, nth long" + ", ids binary" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    # pandas would turn ids into inexact floats where one is null, so they travel as text.
    texts = docs.select(F.col("doc_id").cast("long").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def best_two_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Fills bins of ``len(counts) - 1`` with ``counts[n]`` items of each length ``n``.

    Each entry is a number of equal bins and how many items of each length one of them holds. A bin
    takes the longest item that still fits until none does. Then its shortest item gives way to the
    two free items that fill the widened gap best, if they fill more of it than the item did.
    """
    size, left, bins = len(counts) - 1, counts.astype(np.int64).copy(), []
    lengths = np.arange(size + 1)
    while left[1:].any():
        fitting = np.maximum.accumulate(np.where(left > 0, lengths, 0))  # the longest free length up to each
        gap, held = size, {}
        while gap and (n := int(fitting[gap])):
            taken = held[n] = int(min(left[n], gap // n))
            gap -= taken * n
            if taken == left[n]:
                fitting[fitting == n] = fitting[n - 1]
            elif gap >= n:
                raise AssertionError("a fitting item was left out")
        shortest = min(held)
        if gap:
            free = left.copy()
            for n, taken in held.items():
                free[n] -= taken
            room = gap + shortest
            fitting = np.maximum.accumulate(np.where(free > 0, lengths, 0))
            first = lengths[1:room][free[1:room] > 0]
            second = fitting[room - first]
            second = np.where((second == first) & (free[first] < 2), fitting[first - 1], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > shortest:
                best = int(both.argmax())
                held[shortest] -= 1
                for n in (int(first[best]), int(second[best])):
                    held[n] = held.get(n, 0) + 1
        held = {n: taken for n, taken in held.items() if taken}
        times = min(int(left[n]) // taken for n, taken in held.items())
        for n, taken in held.items():
            left[n] -= times * taken
        bins.append((times, held))
    return bins


def places(bins: list[tuple[int, dict[int, int]]], size: int) -> np.ndarray:
    """Rows (length, first rank, items per bin, first bin, offset), sorted; ranks count equal lengths."""
    rows, ranks, sequence = [], np.zeros(size + 1, np.int64), 0
    for times, held in bins:
        offset = 0
        for n, taken in held.items():
            rows.append((n, ranks[n], taken, sequence, offset))
            ranks[n] += times * taken
            offset += taken * n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places: ``sequence_id`` and ``offset``, gapless from 0.

    Null and empty texts hold only ``end_id``. A null doc_id stays null, and repeated rows are packed
    as often as they occur. Other columns are ignored. ``with_ids`` adds the token
    ids as little-endian unsigned 32-bit integers.
    """
    spark = docs.sparkSession
    table = job_dir(spark, "packing", fresh=True)
    tokenized_pieces(docs, tokenizer_file, length, end_id, with_ids).write.parquet(table)
    pieces = spark.read.parquet(table)
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(length + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `length` rows
        counts[row["length"]] = row["n"]
    slots = places(best_two_fit(counts), length)

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, rank = lengths.to_numpy(), ranks.to_numpy()
        at = np.searchsorted(slots[:, 0] * 2**48 + slots[:, 1], n * 2**48 + rank, side="right") - 1
        _, first, taken, sequence, offset = slots[at].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // taken, "offset": offset + (rank - first) % taken * n})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_rank = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    placed = pieces.join(first_rank, ["length", "task"]).withColumn("place", place("length", F.col("first_rank") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset", *(["ids"] if with_ids else []))
