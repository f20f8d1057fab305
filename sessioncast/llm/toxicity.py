"""A convolutional text classifier for toxic documents, trained on all labelled documents at once.

A word's vector is the sum of those of its hashed spelling and of its hashed first letters, so that
inflected and unseen forms share what was learned. Filters over one, two and three words slide over
the whole text; the strongest response of each counts. Labelled documents are dealt into shards; in each
pass every shard trains the same model in NumPy, and what they learned is averaged. Further labelled
documents calibrate scores to probabilities, and give each language the threshold that served it best.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.memory import HASHED_WORDS, Recent, forget_others, give_back, worker_state
from sessioncast.sources.tables import checkpointed

BUCKETS = 1 << 15
STEM = 5
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Labelled documents of a shard, which one task trains on.
SHARD_ROWS = 10_000
PASSES = 8
#: Uncalibrated scores are counted in steps of this size, up to 30 on both sides.
STEP = 0.002
#: Texts that a task turns from Arrow into Python strings at a time.
READ = 100
#: What shards learned is added up in whole multiples of this, so that their order doesn't matter.
GRAIN = 2.0**-24
#: Labelled ids are marked in stretches of so many bits, and in so many stretches at most (16 MB).
MARKS, MOST_MARKS = 1 << 15, 1 << 12


def word_code(word: str) -> int:
    """Buckets of the spelling and of the first letters of a word, in one integer."""
    plain = word.lower().strip(".,;:!?\"'()*&%$#|")
    data, stem = plain.encode("utf-8", "replace"), plain[:STEM].encode("utf-8", "replace")
    return zlib.crc32(data) % BUCKETS << 15 | zlib.crc32(stem, 1) % BUCKETS


def text_codes(text: str) -> np.ndarray:
    return np.fromiter(map(worker_state(Recent, word_code, HASHED_WORDS).__getitem__, text.split()), np.int32)


def all_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The codes of all texts as bytes, for few texts at a time."""
    for texts in batches:
        for at in range(0, len(texts), READ):
            yield pa.array([text_codes(text).tobytes() for text in texts[at : at + READ].to_pylist()], pa.binary())
    give_back()


def bucket_counts(texts: Sequence[np.ndarray]) -> np.ndarray:
    """How often each bucket occurs in the word codes of ``texts``."""
    seen = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(texts), READ):
        words = np.concatenate(texts[at : at + READ])
        seen += np.bincount(words >> 15, minlength=BUCKETS) + np.bincount(words & BUCKETS - 1, minlength=BUCKETS)
    return seen


@dataclass
class ToxicityModel:
    """Embeddings, filters (width, word, size, filter), output weights, calibration and thresholds."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5
    thresholds: dict[str, float] = field(default_factory=dict)

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, *self.filters, self.biases, self.output]

    def responses(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word codes with gaps between texts, word vectors, responses, and where each text starts."""
        gap = np.full(max(WIDTHS) - 1, -1, np.int32)
        codes = np.concatenate([part for text in texts for part in (text if len(text) else gap[:1], gap)])
        starts = np.cumsum([0, *(max(len(text), 1) + len(gap) for text in texts[:-1])])
        words = self.vectors[codes >> 15] + self.vectors[codes & BUCKETS - 1]
        words[codes < 0] = 0
        out = np.tile(self.biases, (len(codes), 1))
        for i, filters in enumerate(self.filters):
            for ahead, weights in enumerate(filters):
                out[: len(codes) - ahead, i * FILTERS : (i + 1) * FILTERS] += words[ahead:] @ weights
        return codes, words, out, starts

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        _, _, responses, starts = self.responses(texts)
        strongest = np.maximum.reduceat(responses, starts)
        return np.maximum(strongest, 0) @ self.output[:-1] + self.output[-1]

    def raw_scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Logits, for texts of any length in portions of bounded size."""
        out, portion, words = [], [], 0
        for text in [*texts, None]:
            if portion and (text is None or words + len(text) > 100_000):
                out.append(self.logits(portion))
                portion, words = [], 0
            if text is not None:
                portion.append(text)
                words += len(text)
        return np.concatenate(out) if out else np.zeros(0)

    def calibrated(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -30, 30)))

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        return self.calibrated(self.raw_scores(texts))


def new_model(seed: int) -> ToxicityModel:
    random = np.random.default_rng(seed)
    return ToxicityModel(
        random.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32), [random.normal(0, 0.3, (width, SIZE, FILTERS)).astype(np.float32) for width in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32), np.append(random.normal(0, 0.3, len(WIDTHS) * FILTERS), -1).astype(np.float32),
    )


def gradients(model: ToxicityModel, texts: Sequence[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy; only the word positions with the strongest responses take part."""
    codes, words, responses, starts = model.responses(texts)
    strongest = np.maximum.reduceat(responses, starts)
    rows, columns = np.nonzero(responses == np.repeat(strongest, np.diff([*starts, len(codes)]), axis=0))
    where = np.zeros(strongest.shape, np.int64)
    where[np.searchsorted(starts, rows, side="right") - 1, columns] = rows
    active = np.maximum(strongest, 0)
    error = (1 / (1 + np.exp(-np.clip(active @ model.output[:-1] + model.output[-1], -30, 30))) - labels) / len(labels)
    back = (error[:, None] * model.output[:-1]) * (strongest > 0)
    of_vectors = np.zeros_like(model.vectors)
    of_filters = []
    for i, filters in enumerate(model.filters):
        of_filter, own = np.zeros_like(filters), slice(i * FILTERS, (i + 1) * FILTERS)
        for ahead, weights in enumerate(filters):
            at = np.minimum(where[:, own] + ahead, len(codes) - 1)
            of_filter[ahead] = np.einsum("dfs,df->sf", words[at], back[:, own])
            of_word = back[:, own, None] * weights.T
            used = codes[at] >= 0
            for bucket in (codes[at] >> 15, codes[at] & BUCKETS - 1):
                np.add.at(of_vectors, bucket[used], of_word[used])
        of_filters.append(of_filter)
    return [of_vectors, *of_filters, back.sum(0), np.append(error @ active, error.sum())]


def train(model: ToxicityModel, texts: Sequence[np.ndarray], labels: np.ndarray, passes: int, seed: int, rate: float = 0.01, left_out: float = 0.5) -> None:
    """Adam over mini-batches, in place.

    Each time, other words are left out at random, so that no document is learned by its rare words.
    """
    random = np.random.default_rng(seed)
    means, squares = ([np.zeros_like(p) for p in model.parameters()] for _ in range(2))
    steps, batch = 0, 64
    for _ in range(passes):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            steps += 1
            chosen = order[at : at + batch]
            shown = [texts[i][random.random(len(texts[i])) >= left_out] for i in chosen]
            found = gradients(model, shown, labels[chosen])
            for parameter, mean, square, gradient in zip(model.parameters(), means, squares, found, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                parameter -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.99**steps)) + 1e-6) + 1e-5 * parameter


def train_shards(model: ToxicityModel, shards: DataFrame, passes: int, seed: int) -> None:
    """Trains on each partition of ``shards`` (doc_id, codes, label) by itself and moves ``model`` by the mean change.

    A bucket's vector changes by the mean over the shards that have its words, weighted by how often.
    """

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_others()
        rows = pd.concat([pd.DataFrame({"doc_id": [], "codes": [], "label": []}, dtype=object), *batches])
        if not len(rows):
            return
        rows = rows.sort_values(["doc_id", "codes"])
        texts, own = [np.frombuffer(codes, np.int32) for codes in rows["codes"]], deepcopy(model)
        train(own, texts, rows["label"].to_numpy(float), passes, seed)
        seen = bucket_counts(texts)
        weights = [seen[:, None], *[len(texts)] * (len(model.parameters()) - 1)]
        changes = [(after - before.astype(float)) * weight for after, before, weight in zip(own.parameters(), model.parameters(), weights, strict=True)]
        moved = np.concatenate([np.rint(change / GRAIN).ravel() for change in changes])
        total = np.concatenate([moved, seen, [len(texts)]]).astype(np.int64).tobytes()
        del rows, texts
        give_back()
        yield pd.DataFrame({"total": [total]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(part, np.int64) for batch in batches for part in batch["total"])
        if np.ndim(total):
            yield pd.DataFrame({"total": [total.tobytes()]})

    learned = shards.mapInPandas(learn, "total binary").repartition(8).mapInPandas(add, "total binary")
    total = sum(np.frombuffer(row["total"], np.int64) for row in learned.toLocalIterator())  # at most 8 rows of fixed size
    if not np.ndim(total):
        return
    seen, rows = total[-BUCKETS - 1 : -1], total[-1]
    at = 0
    for i, parameter in enumerate(model.parameters()):
        change = total[at : at + parameter.size].reshape(parameter.shape) * GRAIN
        parameter += (change / (rows if i else np.maximum(seen, 1)[:, None])).astype(parameter.dtype)
        at += parameter.size


def best_threshold(scores: np.ndarray, hits: np.ndarray, counts: np.ndarray) -> float:
    """The threshold with the best F1, halfway to the next score below; ``hits`` of ``counts`` texts are toxic at each score."""
    order = np.argsort(-scores)
    f1 = 2 * np.cumsum(hits[order]) / (np.cumsum(counts[order]) + hits.sum())
    at = int(f1.argmax())
    below = scores[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((scores[order[at]] + below) / 2)


def calibrate(model: ToxicityModel, levels: pd.DataFrame) -> None:
    """Fits slope and shift by Newton steps, and a threshold for each language with 20 toxic rows.

    ``levels`` has ``toxic`` of ``n`` texts for each ``lang`` and ``logit``.
    """
    whole = levels.groupby("logit", as_index=False)[["n", "toxic"]].sum()
    logits, n, toxic = (whole[name].to_numpy(float) for name in ("logit", "n", "toxic"))
    if not 0 < toxic.sum() < n.sum():
        return
    inputs, weights = np.column_stack([logits, np.ones(len(logits))]), np.array([1.0, 0.0])
    high, low = (toxic.sum() + 1) / (toxic.sum() + 2), 1 / (n.sum() - toxic.sum() + 2)
    targets = toxic * high + (n - toxic) * low
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        weights -= np.clip(np.linalg.solve((inputs * (n * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2), inputs.T @ (n * p - targets) + 1e-3 * (weights - [1, 0])), -1, 1)
    model.slope, model.shift = max(float(weights[0]), 0.05), float(weights[1])
    model.threshold = best_threshold(model.calibrated(logits), toxic, n)
    for lang, own in levels.groupby("lang"):
        if own["toxic"].sum() >= 20:
            model.thresholds[lang] = best_threshold(model.calibrated(own["logit"].to_numpy()), own["toxic"].to_numpy(), own["n"].to_numpy())


def likely_labelled(docs: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """All ``docs`` whose doc_id is among the ``count`` ones of ``known``, and few others.

    A bit for each of ``known``, by the hash of its id, goes to every task, so that no text is moved.
    """
    bits = MARKS * min(-(-count * 8 // MARKS), MOST_MARKS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    stretch, bit = F.floor(place / MARKS), (place % MARKS).cast("long")
    marks = known.groupBy(stretch.alias("_stretch")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    near = docs.withColumn("_stretch", stretch).join(F.broadcast(marks), "_stretch")
    return near.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns)


def with_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gives the texts of a shard the labels that were dealt to it under their ids; others are left out."""
    forget_others()
    parts = [batch.astype(object) for batch in batches if len(batch)]
    if not parts:
        return
    rows = pd.concat(parts)
    labels = rows[rows["codes"].isna()].set_index("doc_id")["label"]
    texts = rows[rows["codes"].notna()]
    texts = texts.assign(label=texts["doc_id"].map(labels)).dropna(subset="label")
    yield from (texts[at : at + READ] for at in range(0, len(texts), READ))


def fit_toxicity(docs: DataFrame, labels: DataFrame, shard_rows: int = SHARD_ROWS) -> ToxicityModel:
    """Learns from ``labels`` (doc_id, ``label`` 0 or 1) on all their documents, in shards of about ``shard_rows``.

    A quarter of them calibrates the scores. Null labels and ids are left out, a repeated id counts
    as toxic if any of its labels does. With no labelled document every score is low.
    """
    ids = labels.select(F.col("doc_id").try_cast(docs.schema["doc_id"].dataType).alias("doc_id"), "label")
    known = ids.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    count = known.count()
    if not count:
        return new_model(0)
    shards = -(-count // shard_rows)

    code = F.arrow_udf(all_codes, "binary")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3
    about = F.pmod(F.hash("doc_id"), F.lit(shards)).cast("int").alias("shard"), F.col("doc_id").cast("string").alias("doc_id")
    texts = likely_labelled(docs.select("doc_id", "lang", "text"), known, count)
    texts = texts.select(*about, F.col("lang").cast("string"), code(F.coalesce("text", F.lit(""))).alias("codes"), calibrates.alias("calibrates"))
    # Texts and labels meet in their shard, so that word codes are moved once.
    dealt = texts.unionByName(known.select(*about, "label"), allowMissingColumns=True).repartitionById(shards, F.col("shard")).drop("shard")
    coded = checkpointed(dealt.mapInPandas(with_labels, "doc_id string, lang string, codes binary, label double, calibrates boolean"))  # read in every pass
    learned = coded.where("not calibrates").select("doc_id", "codes", "label")
    model = new_model(3)
    if shards > 1:
        for turn in range(PASSES):
            train_shards(model, learned, 1, turn)
    else:  # few documents are gone over more often
        train_shards(model, learned, max(PASSES, min(40, 20_000 // count)), 3)

    @F.pandas_udf("double")
    def logit(codes: pd.Series) -> pd.Series:
        return pd.Series(np.rint(np.clip(model.raw_scores([np.frombuffer(text, np.int32) for text in codes]), -30, 30) / STEP) * STEP)

    levels = coded.where("calibrates").groupBy("lang", logit("codes").alias("logit")).agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("toxic"))
    calibrate(model, levels.toPandas())  # at most 60 / STEP rows for each language
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``is_toxic``, by the threshold of the document's language.

    Null texts are empty. Columns of these names are replaced, all others stay.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        give_back()
        for texts in batches:
            for at in range(0, len(texts), READ):
                yield pa.array(model.scores([text_codes(text) for text in texts[at : at + READ].to_pylist()]), pa.float64())
        give_back()

    threshold = F.lit(model.threshold)
    for lang, value in model.thresholds.items():
        threshold = F.when(F.col("lang") == lang, value).otherwise(threshold)
    scored = docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))
    return scored.withColumn("is_toxic", F.col("toxicity") >= threshold)
