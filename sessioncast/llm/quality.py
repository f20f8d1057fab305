"""Scores the quality of documents from a few statistics of their texts.

Random Fourier features approximate a Gaussian kernel over the statistics. Ridge regression on
them needs only sums over the labelled rows, which partitions add up on their own. Isotonic
regression on further labelled rows turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.sources.tables import job_dir

FEATURES = 300
STATISTICS = 13
#: Raw scores are calibrated in steps of this size.
STEP = 0.002


def _byte_classes() -> np.ndarray:
    groups = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!*&%$#|<>{}[]\\/=+_^~@`", b"\n", b" ")
    return np.array([[byte in group for group in groups] for byte in range(256)], float)


BYTE_CLASSES = _byte_classes()


def text_statistics(text: str) -> np.ndarray:
    """Length and shares of character classes, of repeated words and lines; zeros for an empty text."""
    data, words = text.encode("utf-8", "replace"), text.split()
    if not words:
        return np.zeros(STATISTICS)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASSES / len(data)
    lines, n = text.split("\n"), len(words)
    times = Counter(words)
    return np.array([
        np.log1p(n), len(text) / n, *np.sqrt(shares),
        len(times) / n * np.log1p(n) / np.log1p(len(times)), times.most_common(1)[0][1] / n,
        sum(map(eq, words, words[1:])) / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)),
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``statistics`` of every whole text, stored so that texts are read once; null texts are empty."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "statistics": [text_statistics(text) for text in batch["text"]]})

    # pandas would turn ids into inexact floats where one is null, so they travel as text.
    texts = docs.select(F.col("doc_id").cast("long").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    table = job_dir(docs.sparkSession, "text_statistics", fresh=True)
    texts.mapInPandas(describe, "doc_id string, statistics array<double>").withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(table)
    return docs.sparkSession.read.parquet(table)


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.centre) / self.spread, -8, 8)
        return np.hstack([np.cos(standard @ self.directions + self.phases) * np.sqrt(2 / len(self.phases)), np.ones((len(standard), 1))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probabilities; within a calibrated level the raw score still orders documents, by a trace."""
        raw = self.raw_scores(statistics)
        return 0.998 * np.interp(raw, self.raw, self.calibrated) + 0.002 * np.clip((raw + 1) / 3, 0, 1)


def isotonic(targets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values, by pooling neighbours that are out of order."""
    pools: list[list[float]] = []  # mean, weight, members
    for target, size in zip(targets, sizes, strict=True):
        pools.append([target, size, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, weight, members = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += members
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def fit_quality(labelled: DataFrame, ridge: float = 1e-3, width: float = 3.0, seed: int = 7) -> QualityModel:
    """Learns from all rows of ``labelled``: doc_id, ``statistics`` and ``label`` (0 or 1).

    A fifth of the rows, chosen by doc_id, calibrates the scores that the others fit. Without rows
    every score is 0.5.
    """
    random = np.random.default_rng(seed)
    labelled = labelled.select("statistics", F.col("label").cast("double"), (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")).where("label is not null")
    moments = labelled.select(*(f(F.col("statistics")[i]).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS))).first()
    values = np.array([value or 0.0 for value in moments])
    spread = np.where(values[STATISTICS:] > 1e-9, values[STATISTICS:], 1.0)
    model = QualityModel(
        values[:STATISTICS], spread, random.normal(size=(STATISTICS, FEATURES)) / width, random.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]),
    )

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features = model.features(np.stack(batch["statistics"]))
            total += features.T @ np.column_stack([features, batch["label"]])
        yield pd.DataFrame({"total": [total.ravel()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1) * (FEATURES + 2))
        for batch in batches:
            for part in batch["total"]:
                total += part
        yield pd.DataFrame({"total": [total]})

    summed = labelled.where("not calibrates").mapInPandas(sums, "total array<double>")
    fitted = summed.repartition(16).mapInPandas(merge, "total array<double>")
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    for row in fitted.toLocalIterator():  # one row of fixed size for each of 16 partitions
        total += np.array(row["total"])
    total = total.reshape(FEATURES + 1, FEATURES + 2)
    if not (rows := total[-1, -2]):
        return model
    model.weights = np.linalg.solve(total[:, :-1] + ridge * rows / FEATURES * np.eye(FEATURES + 1), total[:, -1])

    @F.pandas_udf("long")
    def step(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.round(np.clip(model.raw_scores(np.stack(statistics)), -1, 2) / STEP).astype(int))

    levels = labelled.where("calibrates").groupBy(step("statistics").alias("step")).agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("step").toPandas()
    if len(levels):  # at most 3 / STEP rows
        mean = np.average(levels["label"], weights=levels["n"])
        ends = [np.clip(mean, 0.01, 0.49) * 0.02, 1 - np.clip(1 - mean, 0.01, 0.49) * 0.02]
        model.raw = levels["step"].to_numpy() * STEP
        model.calibrated = np.clip(isotonic(levels["label"].to_numpy(), levels["n"].to_numpy()), *ends)
    return model


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score``, from 0 to 1."""

    @F.pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(values)))

    return statistics.withColumn("score", score("statistics"))
