"""Judges whether a document reads like text of its language.

Plain counts reject very short and very repetitive documents. The others are compared with references
of their language, made from all documents: the median share of each class of characters, and how often
each of the commonest words occurs. The Jensen-Shannon distance to both must stay below a limit. Short
documents deviate by chance, so the limits are wider for them, and each comparison needs a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.llm.terms import terms
from sessioncast.sources.tables import checkpointed

SPACE, SYMBOLS = b" \t\n\r\x0b\x0c", b"[#*$%&|<>]"
REPEATED_WORDS = 8  # words in a window that counts as repeated
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
COMMON_WORDS = 100  # of each language, in its reference
WORD = -1  # marks the rows of words among those of character classes
LANGUAGES = 200  # with the most documents; texts of others are compared with the nearest of these

#: Classes of characters, by the first byte of their UTF-8 form.
CLASSES = {
    "vowel": b"aeiou", "consonant": b"bcdfghjklmnpqrstvwxyz", "capital": bytes(range(65, 91)), "digit": b"0123456789", "space": SPACE,
    "sentence mark": b".,;:!?'\"()-", "symbol": bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:!?'\"()-"),
    "accented letter": bytes(range(0xC3, 0xE0)), "far letter": b"\xe0\xe1" + bytes(range(0xE3, 0xF0)), "far symbol": b"\xc2\xe2" + bytes(range(0xF0, 0xF8)),
}
CLASS_OF = np.zeros(256, np.uint8)  # 0: control characters and later bytes of a character
for number, members in enumerate(CLASSES.values(), 1):
    CLASS_OF[list(members)] = number
CLASS_TABLE = CLASS_OF.tobytes()


@dataclass(frozen=True)
class Limits:
    """The largest distances that pass, and how many characters or words each comparison needs.

    To a limit comes what chance may add, which falls with the root of the number of characters or words.
    """

    characters: float = 0.13
    characters_by_chance: float = 1.3
    min_characters: int = 100
    words: float = 0.3
    words_by_chance: float = 3.0
    min_words: int = 30


def repeated_words(words: list[bytes], width: int = REPEATED_WORDS) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))
    reach = 1
    while reach < width:  # number the windows of twice the width by the numbers of their halves
        pairs = ids[:-reach] * len(words) + ids[reach:]
        _, ids, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(pairs):
            return 0
        reach *= 2
    change = np.zeros(len(words) + 1, np.int64)
    found = np.flatnonzero(counts[ids] > 1)
    np.add.at(change, found, 1)
    np.add.at(change, found + width, -1)
    return int(np.count_nonzero(np.cumsum(change) > 0))


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, lines equal to an earlier one, and words in repeated windows."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    spaces = len(data) - len(data.translate(None, SPACE))
    symbols = len(data) - len(data.translate(None, SYMBOLS[1:-1]))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def class_shares(data: bytes) -> np.ndarray:
    counts = np.bincount(np.frombuffer(data.translate(CLASS_TABLE), np.uint8), minlength=len(CLASSES) + 1)[1:]
    return counts / max(counts.sum(), 1)


def distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two distributions, 0 to 1."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(parts.sum() / 2, 0)))


@dataclass
class Reference:
    """What is usual in a language: shares of character classes, of the commonest words and of the rest."""

    classes: np.ndarray
    words: dict[bytes, int]
    shares: np.ndarray

    def distances(self, classes: np.ndarray, counts: Counter) -> tuple[float, float]:
        own = np.zeros(len(self.shares))
        for word, at in self.words.items():
            own[at] = counts.get(word, 0)
        total = sum(counts.values())
        own[-1] = total - own.sum()
        return distance(classes, self.classes), distance(own / max(total, 1), self.shares)


def language_references(docs: DataFrame) -> dict[str, Reference]:
    """References of all languages in ``lang``. Each document counts the same, whatever its length."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, float] = {}

        def rows() -> pd.DataFrame:
            return pd.DataFrame([(*key, value) for key, value in sums.items()], columns=["lang", "kind", "name", "share"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                words = terms(data)
                if not words:
                    continue
                for at, share in enumerate(class_shares(data)):
                    key = lang, at, b"%.2f" % share
                    sums[key] = sums.get(key, 0) + 1
                for word, count in Counter(words).items():
                    key = lang, WORD, word[:100]
                    sums[key] = sums.get(key, 0) + count / len(words)
                if len(sums) > 200_000:
                    yield rows()
                    sums.clear()
        if sums:
            yield rows()

    texts = docs.select(F.col("lang").cast("string"), "text").where("lang is not null and text is not null")
    counted = texts.mapInPandas(add_up, "lang string, kind int, name binary, share double").groupBy("lang", "kind", "name").agg(F.sum("share").alias("share"))
    sums = checkpointed(counted)  # as many rows as there are words
    # At most 100 words and 101 rounded shares for each class are fetched, of at most 200 languages.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc(F.round("share", 6)), "name"))
    common = sums.where(F.col("kind") == WORD).withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    largest = sums.where("kind = 0").groupBy("lang").agg(F.sum("share").alias("documents")).orderBy(F.desc("documents"), "lang").limit(LANGUAGES)
    found = common.union(sums.where(F.col("kind") != WORD).withColumn("place", F.lit(0))).join(F.broadcast(largest), "lang").toPandas()
    references = {}
    for lang, rows in found.groupby("lang"):
        of_word = rows[rows["kind"] == WORD].sort_values("place")
        shares = (of_word["share"] / of_word["documents"]).to_numpy()
        classes = np.zeros(len(CLASSES))
        for kind, bins in rows[rows["kind"] != WORD].groupby("kind"):
            bins = bins.assign(name=bins["name"].map(float)).sort_values("name")
            classes[kind] = bins["name"].iloc[np.searchsorted(bins["share"].cumsum(), bins["share"].sum() / 2)]
        words = {bytes(word): at for at, word in enumerate(of_word["name"])}
        references[lang] = Reference(classes / max(classes.sum(), 0.01), words, np.append(shares, max(1 - shares.sum(), 0)))
    return references


def judge_texts(docs: DataFrame, references: dict[str, Reference], limits: Limits = Limits()) -> DataFrame:
    """``docs`` with counts, distances to the language's reference, ``base_failed`` and ``kept``.

    Counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``. A document
    fails at once if it has fewer than 20 words or more than 30 percent of them in repeated windows of
    eight. The others are kept unless a distance is above its limit. ``class_distance`` and
    ``word_distance`` are null where the document is too short for the comparison or no reference
    exists. Texts without a known language are compared with the nearest one. Null texts have no words.
    Columns of these names are replaced, all others stay.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double")
    def measure(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(*plain_counts(text), *distances(text, lang)) for text, lang in zip(texts, langs, strict=True)], columns=names)

    def distances(text: str, lang: str | None) -> tuple[float | None, float | None]:
        data = text.encode("utf-8", "surrogatepass")
        counts = Counter(terms(data))
        words = counts.total()
        if not references or not words:
            return None, None
        classes = class_shares(data)
        known = [references[lang]] if lang in references else references.values()
        of_classes, of_words = min((reference.distances(classes, counts) for reference in known), key=sum)
        return of_classes if len(text) >= limits.min_characters else None, of_words if words >= limits.min_words else None

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance"]
    measured = docs.withColumn("_measured", measure(F.coalesce("text", F.lit("")), F.col("lang").cast("string")))
    judged = measured.withColumns({name: F.col("_measured")[name] for name in names}).drop("_measured")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)
    far = (F.col("class_distance") > limits.characters + limits.characters_by_chance / F.sqrt(F.greatest(F.length("text"), F.lit(1)))) | (
        F.col("word_distance") > limits.words + limits.words_by_chance / F.sqrt(F.greatest("n_words", F.lit(1)))
    )
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~F.coalesce(far, F.lit(False)))
