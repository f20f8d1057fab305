"""Byte-level BPE encoding and decoding with array-based pre-tokenisation.

Texts are cut where the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

starts its matches, without running a regular expression. Each code point becomes a symbol (its class
and, where the pattern looks ahead, what follows). A symbol is a transition function on a few
states; functions compose associatively, so a scan over blocks gives the state before every
code point at once. The slices between cuts are merged by rank and remembered.
"""

from __future__ import annotations

import base64
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.memory import Recent, worker_state

# Symbols: the class of a code point; white space is told apart by what follows it.
LETTER, NUMBER, OTHER, SPACE_IN_RUN, SPACE_LAST, BLANK_LAST, SHORT_FORM, LONG_FORM = range(8)
# States: what the match before a code point is in the middle of.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_BLANK, ONE_LEFT, TWO_LEFT = range(8)

#: Code points of the Unicode property White_Space.
WHITE_SPACE = [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Longer slices are merged each time instead of remembered.
LONG = 100
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(1)
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_IN_RUN for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    out[WHITE_SPACE] = SPACE_IN_RUN
    return out


def step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a code point, and whether a match starts at it."""
    if state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT_FORM, LONG_FORM):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return (ONE_LEFT if symbol == SHORT_FORM else TWO_LEFT), True
    if symbol in (LETTER, NUMBER, OTHER):
        own = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}[symbol]
        return own, state not in (own, AFTER_BLANK)
    if symbol == SPACE_IN_RUN:
        return IN_SPACES, state != IN_SPACES
    return (AFTER_BLANK if symbol == BLANK_LAST else FRESH), True


@lru_cache(1)
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every function that symbols compose to: the products, what each does to a state, the function
    of each symbol, and where matches start by state and symbol."""
    basic = [tuple(step(state, symbol)[0] for state in range(8)) for symbol in range(8)]
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(8)), *basic]))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in basic:
            if (h := tuple(g[s] for s in f)) not in known:
                known[h] = len(known)
                todo.append(h)
    functions = list(known)
    product = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint16)
    starts = np.array([[step(state, symbol)[1] for symbol in range(8)] for state in range(8)])
    return product, np.array(functions, np.uint8), np.array([known[f] for f in basic], np.uint16), starts


def scan(functions: np.ndarray) -> np.ndarray:
    """The composition of each function with all before it, by blocks."""
    product = transitions()[0]
    if len(functions) <= 64:
        return np.array(list(accumulate(functions.tolist(), lambda f, g: int(product[f, g]))), np.uint16)
    width = int(len(functions) ** 0.5)
    blocks = np.zeros(-(-len(functions) // width) * width, np.uint16)  # function 0 changes nothing
    blocks[: len(functions)] = functions
    columns = np.ascontiguousarray(blocks.reshape(-1, width).T)
    for i in range(1, width):
        columns[i] = product[columns[i - 1], columns[i]]
    before = np.concatenate([np.zeros(1, np.uint16), scan(columns[-1])[:-1]])
    return product[before, columns].T.reshape(-1)[: len(functions)]


def match_starts(points: np.ndarray) -> np.ndarray:
    """Positions at which the pattern's matches start, for an array of code points."""
    if not len(points):
        return np.zeros(0, np.int64)
    symbols = classes()[points]
    following = np.append(symbols[1:], SPACE_IN_RUN)
    last = (symbols == SPACE_IN_RUN) & (following != SPACE_IN_RUN)
    quotes = np.flatnonzero(points[:-1] == ord("'"))
    symbols[last] = np.where(points[last] == ord(" "), BLANK_LAST, SPACE_LAST)
    ahead = [points[np.minimum(quotes + i, len(points) - 1)] for i in (1, 2)]
    for ending in CONTRACTIONS:
        fits = ahead[0] == ord(ending[0])
        if len(ending) == 2:
            fits &= (ahead[1] == ord(ending[1])) & (quotes + 2 < len(points))
        symbols[quotes[fits]] = SHORT_FORM if len(ending) == 1 else LONG_FORM
    _, effects, of_symbol, starts = transitions()
    states = effects[scan(of_symbol[symbols]), FRESH]
    return np.flatnonzero(starts[np.concatenate([np.array([FRESH], np.uint8), states[:-1]]), symbols])


class ByteBpe:
    """A vocabulary of byte strings by rank, as in ``.tiktoken`` files."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.bytes_of = ranks, {rank: token for token, rank in ranks.items()}
        self.id_of = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.cached = Recent(lambda piece: self.merge(piece.encode()))

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, data: bytes) -> bytes:
        """Joins the adjacent pair of lowest rank, leftmost first, until no pair has a rank."""
        if data in self.id_of:
            return self.id_of[data]
        parts = [data[i : i + 1] for i in range(len(data))]
        if len(parts) > 500:
            return self._merge_long(parts)
        rank, none = self.ranks.get, len(self.ranks) + 1
        pairs = [rank(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            parts[i] = joined = parts[i] + parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(joined + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + joined, none)
        return b"".join([self.id_of[part] for part in parts])

    def _merge_long(self, parts: list[bytes]) -> bytes:
        """The same with a heap and linked neighbours, for runs such as a long line of dashes."""
        from heapq import heapify, heappop, heappush

        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, parts[i], parts[i + 1]) for i in range(n - 1) if (rank := self.ranks.get(parts[i] + parts[i + 1])) is not None]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if parts[i] is not left or j >= n or parts[j] is not right:
                continue  # one of the two has been joined meanwhile
            parts[i], parts[j], after[i] = left + right, b"", after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (rank := self.ranks.get(parts[a] + parts[b])) is not None:
                    heappush(heap, (rank, a, parts[a], parts[b]))
        return b"".join([self.id_of[part] for part in parts if part])

    def encode(self, text: str) -> tuple[bytes, np.ndarray]:
        """The ids as little-endian unsigned 32-bit integers, and where each match starts in the text."""
        starts = match_starts(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"))
        cuts, cached = [*starts.tolist(), len(text)], self.cached
        return b"".join([cached[text[i:j]] if j - i < LONG else self.merge(text[i:j].encode()) for i, j in zip(cuts, cuts[1:], strict=False)]), starts

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids (``ids``, little-endian unsigned 32-bit) and match starts of every whole text.

    Null texts count as empty and have no ids. Columns other than doc_id and text are ignored.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = worker_state(ByteBpe.from_file, ranks_file)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch[at : at + 500]
                ids, starts = zip(*map(bpe.encode, part["text"]), strict=True)
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "ids": ids, "starts": [s.astype(np.int32) for s in starts]})

    return _texts(docs).mapInPandas(encode, "doc_id string, ids binary, starts array<int>").withColumn("doc_id", F.col("doc_id").cast("long"))


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The bytes that each row's ``ids`` stand for."""

    @F.pandas_udf("binary")
    def decoded(ids: pd.Series) -> pd.Series:
        return ids.map(worker_state(ByteBpe.from_file, ranks_file).decode)

    return encoded.withColumn("decoded", decoded("ids"))


def token_digests(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Number of tokens and SHA-256 of the ids and of the decoded bytes, to compare tokenisations."""
    encoded = encode_documents(docs, ranks_file).drop("starts")
    return decode_documents(encoded, ranks_file).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _texts(docs: DataFrame) -> DataFrame:
    # pandas would turn ids into inexact floats where one is null, so they travel as text.
    return docs.select(F.col("doc_id").cast("long").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
