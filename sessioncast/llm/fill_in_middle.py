"""Rearranges documents so that a model learns to fill in their middle.

The cuts lie between words, so the words before them must be counted. Texts are cut into chunks where a
rolling hash of the last 16 bytes says so; copies and common passages therefore give the same chunks,
wherever they stand. What a chunk adds to the count is remembered by its bytes: how many words end in
it, and whether it begins and ends within a word. These summaries, added up, say in which chunk a cut
lies, and only that chunk is looked at again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.memory import Recent, worker_state

SPACES = frozenset(b" \t\n\r\x0b\x0c")
HASHED = 16  # bytes that the rolling hash covers
CUT_BITS = np.uint32(0xFF000000)  # all zero in one of 256 positions
LONGEST = 4096  # bytes in a chunk
BLOCK = 1 << 20  # bytes hashed at a time
REMEMBERED = 50_000  # chunks
SEED, USED_PERCENT, SUFFIX_FIRST_PERCENT = 42, 50, 80
MARKS = ("<P>", "<S>", "<M>")


def chunk_ends(data: bytes) -> np.ndarray:
    """Where chunks end; the same bytes are cut at the same places, up to the first cut in them."""
    found = [np.zeros(1, np.int64)]
    for at in range(0, len(data), BLOCK):
        start = max(at - HASHED + 1, 0)
        hashes = np.frombuffer(data, np.uint8, min(at + BLOCK, len(data)) - start, start).astype(np.uint32) * np.uint32(0x9E3779B1)
        for width in (1, 2, 4, 8):
            hashes = hashes[width:] * np.uint32(0x85EBCA6B) ^ (hashes[:-width] >> np.uint32(15)) + hashes[:-width]
        found.append(np.flatnonzero((hashes & CUT_BITS) == 0) + start + HASHED)
    ends = np.append(np.concatenate(found), len(data))
    if np.diff(ends).max(initial=0) > LONGEST:
        ends = np.concatenate([np.arange(a, b, LONGEST) for a, b in zip(ends[:-1], ends[1:])] + [ends[-1:]])
    return np.unique(ends)[1:]


def summary(chunk: bytes) -> int:
    """Words that end before the chunk does, times 4, plus 2 if it begins and 1 if it ends within a word."""
    inside = chunk[-1] not in SPACES
    return (len(chunk.split()) - inside) * 4 + 2 * (chunk[0] not in SPACES) + inside


class Units:
    """Words, each with the white space before it, and white space at the end as one more unit."""

    def __init__(self, data: bytes):
        self.data, self.ends = data, chunk_ends(data)
        known = worker_state(Recent, summary, REMEMBERED)
        starts = [0, *self.ends[:-1].tolist()]
        found = np.fromiter((known[data[a:b]] for a, b in zip(starts, self.ends.tolist())), np.int64, len(self.ends))
        begins, inside = found & 2 > 0, found & 1 > 0
        at_end = inside & ~np.append(begins[1:], False)  # a word ends with the chunk unless the next one goes on with it
        self.inner = found >> 2
        self.words = np.cumsum(self.inner + at_end)
        self.n = int(self.words[-1] + (not inside[-1])) if len(found) else 0

    def end(self, units: int) -> int:
        """Bytes in the first ``units`` units."""
        if not units:
            return 0
        if units > self.words[-1]:
            return len(self.data)
        i = int(np.searchsorted(self.words, units))
        left = units - (int(self.words[i - 1]) if i else 0)
        if left > self.inner[i]:
            return int(self.ends[i])
        start = int(self.ends[i - 1]) if i else 0
        spaces = np.isin(np.frombuffer(self.data, np.uint8, int(self.ends[i]) - start, start), [*SPACES])
        return start + int(np.flatnonzero(~spaces[:-1] & spaces[1:])[left - 1]) + 1


def rearranged(doc_id: str | None, text: str) -> tuple[int, str, int | None, int | None, str]:
    """Units, form, characters in prefix and middle, and the new text."""
    data = text.encode("utf-8", "surrogatepass")
    units = Units(data)
    digest = hashlib.sha256(f"{SEED}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or doc_id is None or h3 % 100 >= USED_PERCENT or any(mark in text for mark in MARKS):
        return units.n, "plain", None, None, text
    a, b = (units.end(k) for k in sorted((h1 % (units.n + 1), h2 % (units.n + 1))))
    prefix, middle, suffix = (part.decode("utf-8", "surrogatepass") for part in (data[:a], data[a:b], data[b:]))
    if h4 % 100 < SUFFIX_FIRST_PERCENT:
        return units.n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return units.n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Half of the documents, chosen by a hash of doc_id, are cut at two places between units. The middle goes
    to the end: after prefix and suffix (``psm``) or, mostly, after suffix and prefix (``spm``). The others
    stay ``plain``, and so do empty and null texts, texts that contain a mark, and rows without doc_id.
    Columns of these names are replaced, all others stay. ``restored`` gives the text back.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [rearranged(doc_id, text) for doc_id, text in zip(ids, texts, strict=True)]
        return pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    names = ["n", "form", "prefix_chars", "middle_chars", "output"]
    parts = docs.withColumn("_parts", rearrange(F.col("doc_id").cast("string"), F.coalesce("text", F.lit(""))))
    return parts.withColumns({name: F.col("_parts")[name] for name in names}).drop("_parts")


def restored(output: str = "output", form: str = "form") -> Column:
    """The text as it was before ``fill_in_middle``."""
    parts = F.split(output, "<[PSM]>")  # nothing, two outer parts, the middle
    return F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2])).when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output))
