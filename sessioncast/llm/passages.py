"""Removes passages that an earlier document has too, byte by byte, with suffix arrays.

A window of 50 bytes belongs to the gram in it with the least hash, wherever it occurs. Neighbouring
windows of one gram are a run. One exchange of packed hashes settles most runs: a gram found nowhere
else cannot repeat, and a run that an earlier document has as a whole is removed. Only the runs
around the edges of copies are left. Their texts meet under the gram and 13 bytes on one side of
it, are sorted by suffix, and equal windows stand next to each other. Where too many runs share a
gram for one task, such as those at the end of a common licence line, windows meet under all their bytes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.buckets import bucket_slices, digits, round_bits, split_further
from sessioncast.llm.memory import forget_others, give_back
from sessioncast.llm.suffix_array import spread, suffix_arrays
from sessioncast.sources.tables import job_dir

WINDOW, GRAM, SIDE = 50, 24, 13
PORTION = 1_000_000  # bytes that a task looks at together
READ = 200  # texts that a task turns from Arrow into Python strings at a time
SORTED_AT_ONCE = 750_000
CROWD = 20_000  # open runs of one gram that are still sorted together
SHARES = 32  # into which the places of a common window are dealt
LOW = np.uint64(0xFFFFFFFF)

#: Consecutive windows of a document, by the first one and their number.
COVERED = ("covered_doc", "covered_mark", "covered_first", "covered_n")


def mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    return x


def find_runs(data: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
    """The runs of documents that lie one after the other: document, first window (in ``data``), number
    of windows, distance to the gram, hash of the gram, and hash of the whole run."""
    none = {name: np.zeros(0, np.uint64 if name in ("gram", "whole") else np.int64) for name in ("doc", "first", "n", "at", "gram", "whole")}
    if len(data) < WINDOW:
        return none
    hashes = {1: mixed(data.astype(np.uint64) + np.uint64(1))}
    for width, (a, b) in {2: (1, 1), 4: (2, 2), 8: (4, 4), 16: (8, 8), GRAM: (16, 8)}.items():
        hashes[width] = mixed(hashes[a][: len(data) - width + 1] * np.uint64(3) + hashes[b][a : len(data) - b + 1])
    grams = hashes[GRAM]
    least = (grams & ~LOW) | np.arange(len(grams), dtype=np.uint64)
    span = WINDOW - GRAM + 1
    for step in (1, 2, 4, 8, span - 16):
        least = np.minimum(least[:-step], least[step:])
    gram_at = (least & LOW).astype(np.int64)
    doc = np.searchsorted(ends, np.arange(len(gram_at)), side="right")
    valid = np.arange(len(gram_at)) + WINDOW <= ends[doc]
    new = np.append(True, (gram_at[1:] != gram_at[:-1]) | (doc[1:] != doc[:-1])) & valid
    first = np.flatnonzero(new)
    if not len(first):
        return none
    last = np.append(first[1:], len(gram_at)) - 1
    last = np.minimum(last, ends[doc[first]] - WINDOW)
    n, at = last - first + 1, gram_at[first] - first

    def window(i: np.ndarray) -> np.ndarray:
        return mixed(mixed(grams[i]) + grams[i + GRAM] * np.uint64(5) + hashes[2][i + 2 * GRAM])

    whole = mixed(window(first) * np.uint64(7) + window(last) + (n * 64 + at).astype(np.uint64))
    return {"doc": doc[first], "first": first, "n": n, "at": at, "gram": grams[gram_at[first]], "whole": whole}


def settle(gram: np.ndarray, whole: np.ndarray, doc_id: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the runs; which of them, in that order, an earlier document has as a whole; and which
    are not covered but share their gram with a different run."""
    order = np.lexsort((doc_id, whole, gram))
    gram, whole, doc_id = gram[order], whole[order], doc_id[order]
    new_gram = np.append(True, gram[1:] != gram[:-1])[: len(gram)]
    new_whole = new_gram | np.append(True, whole[1:] != whole[:-1])[: len(gram)]
    heads = np.flatnonzero(new_whole)
    covered = doc_id > np.repeat(doc_id[heads], np.diff(np.append(heads, len(gram))))
    grams = np.flatnonzero(new_gram)
    sizes = np.diff(np.append(grams, len(gram)))
    several = np.repeat(np.add.reduceat(new_whole, grams, dtype=int) > 1, sizes) if len(grams) else new_gram
    return order, covered, several & ~covered


def merged(doc: np.ndarray, mark: np.ndarray, first: np.ndarray, n: np.ndarray) -> dict[str, bytes]:
    """Packs covered windows, neighbouring runs as one."""
    order = np.lexsort((first, mark, doc))
    doc, mark, first, n = (x[order].astype(np.int64) for x in (doc, mark, first, n))
    new = np.append(True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]) | (first[1:] != first[:-1] + n[:-1]))[: len(doc)]
    heads = np.flatnonzero(new)
    total = np.add.reduceat(n, heads) if len(heads) else n
    return dict(zip(COVERED, (x.tobytes() for x in (doc[heads], mark[heads], first[heads], total)), strict=True))


def unpacked(rows: pd.DataFrame, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name]), kind) for name, kind in kinds.items()]


#: Runs as they are sent: how many each document has, and what tells them apart.
PACKED = {"docs": np.int64, "marks": np.uint32, "counts": np.uint32, "gram": np.uint32, "whole": np.uint32, "whole_high": np.uint16, "first": np.uint16, "first_high": np.uint32, "shape": np.uint16}

ROWS = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in (*PACKED, *COVERED))])


def pack_by_bucket(bucket: np.ndarray, doc: np.ndarray, mark: np.ndarray, runs: list[np.ndarray]) -> list[dict]:
    """A row for each bucket with runs. ``runs`` holds the columns of ``PACKED`` from the fourth on."""
    order = np.lexsort((mark, doc, bucket))
    bucket, doc, mark, runs = bucket[order], doc[order], mark[order], [column[order] for column in runs]
    new = np.append(True, (doc[1:] != doc[:-1]) | (mark[1:] != mark[:-1]))[: len(doc)]
    rows = []
    for k, own in bucket_slices(bucket):
        new[own.start] = True
        heads = np.flatnonzero(new[own]) + own.start
        columns = [doc[heads], mark[heads], np.diff(np.append(heads, own.stop)), *(column[own] for column in runs)]
        rows.append({"bucket": k, **{name: column.astype(kind).tobytes() for (name, kind), column in zip(PACKED.items(), columns, strict=True)}, **dict.fromkeys(COVERED, b"")})
    return rows


def split_runs(rows: pd.DataFrame, bits: int, nth: int) -> pd.DataFrame:
    """Sends the runs in ``rows`` on to the buckets of the next round. What is covered goes along."""
    docs, marks, counts, *runs = unpacked(rows, **PACKED)
    sizes = rows["gram"].str.len().to_numpy() // 4
    bucket = np.repeat(rows["bucket"].to_numpy(np.int64) << bits, sizes) + digits(runs[0], bits, nth)
    out = pack_by_bucket(bucket, np.repeat(docs, counts), np.repeat(marks, counts), runs)
    known = rows[rows[COVERED[0]].str.len() > 0]
    if len(known):
        covered = merged(*unpacked(known, **dict.fromkeys(COVERED, np.int64)))
        out.append({"bucket": int(known["bucket"].iloc[0]) << bits, **dict.fromkeys(PACKED, b""), **covered})
    return pd.DataFrame(out, columns=rows.columns)


def packed_runs(texts: DataFrame, rounds: list[int]) -> DataFrame:
    """Runs by the bucket of their gram. Those covered within a portion of documents are settled at once."""
    first_bits = rounds[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others()
        held, size = [], 0
        for part in (batch[at : at + READ].to_pydict() for batch in batches for at in range(0, len(batch), READ)):
            for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                held.append((doc_id, data))
                size += len(data)
                if size >= PORTION:
                    yield portion(held)
                    held, size = [], 0
                    give_back()
        if held:
            yield portion(held)

    def portion(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        ids, marks = np.array([doc_id for doc_id, _ in held], np.int64), np.array([zlib.crc32(data) for _, data in held], np.int64)
        ends = np.cumsum([len(data) for _, data in held])
        runs = find_runs(np.frombuffer(b"".join(data for _, data in held), np.uint8), ends)
        runs["first"] = runs["first"] - np.append(0, ends)[runs["doc"]]
        order, covered, _ = settle(runs["gram"], runs["whole"], ids[runs["doc"]])
        done, left = order[covered], np.sort(order[~covered])
        doc, first, n, at, gram, whole = (runs[name][left] for name in ("doc", "first", "n", "at", "gram", "whole"))
        sent = [gram >> np.uint64(32), whole & LOW, whole >> np.uint64(48), first & 0xFFFF, first >> 16, n * 32 + at]
        rows = pack_by_bucket((gram & np.uint64((1 << first_bits) - 1)).astype(np.int64), ids[doc], marks[doc], sent)
        if len(done):
            covered = merged(ids[runs["doc"][done]], marks[runs["doc"][done]], runs["first"][done], runs["n"][done])
            rows.append({"bucket": int(marks[0]) % (1 << first_bits), **dict.fromkeys(PACKED, b""), **covered})
        return pa.RecordBatch.from_pylist(rows, ROWS)

    rows = texts.mapInArrow(pack, "bucket long, " + ", ".join(f"{name} binary" for name in (*PACKED, *COVERED)))
    return split_further(rows, rounds, split_runs)


def settle_bucket(rows: pd.DataFrame, crowd: int = CROWD) -> pd.DataFrame:
    """Covered windows, and the runs that are still open, with ``at`` not null; ``crowded`` if more than
    ``crowd`` of them share a gram."""
    give_back()
    docs, marks, counts, gram, low, high, first, first_high, shape = unpacked(rows, **PACKED)
    order, covered, still_open = settle(gram, low.astype(np.uint64) | high.astype(np.uint64) << np.uint64(32), np.repeat(docs, counts))
    doc, mark = np.repeat(docs, counts)[order], np.repeat(marks, counts)[order].astype(np.int64)
    first, n, at = first[order] + (first_high[order].astype(np.int64) << 16), shape[order] >> 5, shape[order] & 31
    grams = np.flatnonzero(np.append(True, np.diff(gram[order]) != 0)[: len(order)])
    crowded = np.repeat(np.add.reduceat(still_open, grams, dtype=int) > crowd, np.diff(np.append(grams, len(order)))) if len(grams) else still_open
    known = unpacked(rows, **dict.fromkeys(COVERED, np.int64))
    joined = [np.concatenate([old, new[covered]]) for old, new in zip(known, (doc, mark, first, n), strict=True)]
    joined = [np.frombuffer(data, np.int64) for data in merged(*joined).values()]
    done = pd.DataFrame(dict(zip(("doc_id", "mark", "first", "n"), joined, strict=True)))
    todo = pd.DataFrame({"doc_id": doc[still_open], "mark": mark[still_open], "first": first[still_open], "n": n[still_open].astype(np.int64), "at": at[still_open].astype(np.int32), "crowded": crowded[still_open]})
    return pd.concat([done.assign(at=pd.array([None] * len(done), "Int32"), crowded=False), todo.astype({"at": "Int32"})])


RUNS = "doc_id long, mark long, first long, n long, at int, crowded boolean"


def open_texts(texts: DataFrame, runs: DataFrame, buckets: int) -> DataFrame:
    """The bytes of open runs by the bucket of their key: the gram with 13 bytes before or after it. Every
    window of a run holds all of one of the two."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, mark, text, found in zip(batch["doc_id"], batch["mark"], batch["text"], batch["runs"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                for run in found:
                    first, n, gram = run["first"], run["n"], run["first"] + run["at"]
                    middle = min(max(gram - SIDE + 1, first), first + n)  # windows from here on reach far enough behind the gram
                    for start, end, key in ((first, middle, data[gram - SIDE : gram + GRAM]), (middle, first + n, data[gram : gram + GRAM + SIDE])):
                        if end > start:
                            name = hashlib.blake2b(key, digest_size=8).digest()
                            rows.append((int.from_bytes(name[:4], "little"), name, doc_id, mark, start, data[start : end - 1 + WINDOW]))
            if rows:
                out = pd.DataFrame(rows, columns=["bucket", "key", "doc_id", "mark", "first", "text"])
                out["bucket"] %= buckets
                yield from (
                    pd.DataFrame([{"bucket": k, **{name: part[name].to_numpy(np.int64).tobytes() for name in ("doc_id", "mark", "first")}, "n": part["text"].str.len().to_numpy(np.uint8).tobytes(), "key": b"".join(part["key"]), "text": b"".join(part["text"])}])
                    for k, part in out.groupby("bucket")
                )

    found = runs.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("first", "n", "at")).alias("runs"))
    schema = "bucket long, doc_id binary, mark binary, first binary, n binary, key binary, text binary"
    return texts.join(found, ["doc_id", "mark"]).mapInPandas(cut, schema)


def compare_windows(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The windows of crowded runs that a smaller doc_id has too.

    Each window meets its equals only. The smallest doc_id of each is found before and after an exchange,
    and goes to all shares of the window's places, so that no task gets all of a common one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, mark, text, found in zip(batch["doc_id"], batch["mark"], batch["text"], batch["runs"], strict=True):
                data = text.encode("utf-8", "surrogatepass")
                rows += [(data[i : i + WINDOW], doc_id, mark, i) for run in found for i in range(run["first"], run["first"] + run["n"])]
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=["window", "doc_id", "mark", "first"])
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=["window", "doc_id", "mark", "first"])

    found = runs.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    windows = texts.join(found, ["doc_id", "mark"]).mapInPandas(cut, "window binary, doc_id long, mark long, first long")
    least = windows.groupBy("window").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    least = least.select("window", "least", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)).cast("int")
    repeated = windows.withColumn("share", share).join(least, ["window", "share"]).where("doc_id > least")
    return repeated.select("doc_id", "mark", "first", F.lit(1).cast("long").alias("n"))


def compare_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The windows of open runs that a smaller doc_id has too."""
    give_back()
    doc, mark, first, n, key = unpacked(rows, doc_id=np.int64, mark=np.int64, first=np.int64, n=np.uint8, key=np.uint64)
    data, n = np.frombuffer(b"".join(rows["text"]), np.uint8), n.astype(np.int64)
    begin = np.cumsum(n) - n
    order = np.lexsort((doc, key))
    heads = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
    ends = np.append(heads[1:], len(order))
    several = doc[order[heads]] != doc[order[ends - 1]]  # else no other document has the key
    heads, ends = heads[several], ends[several]
    size = np.add.reduceat(np.append(n[order] + 1, 0), np.column_stack([heads, ends]).ravel())[::2] if len(heads) else heads
    by_size = np.argsort(size, kind="stable")
    heads, ends, size = heads[by_size], ends[by_size], size[by_size]
    found = []
    for chosen in np.split(np.arange(len(heads)), np.flatnonzero(np.diff(np.cumsum(size) // SORTED_AT_ONCE)) + 1):
        if not len(chosen):
            continue
        runs = order[spread(heads[chosen], ends[chosen])]
        length = n[runs] + 1
        at = np.cumsum(length) - length
        symbols = np.zeros(length.sum() + WINDOW, np.int64)  # zero ends each run
        symbols[spread(at, at + n[runs])] = data[spread(begin[runs], begin[runs] + n[runs])].astype(np.int64) + 1
        members = ends[chosen] - heads[chosen]
        suffixes = suffix_arrays(symbols[:-WINDOW], at[np.cumsum(members) - members])
        run = np.repeat(np.arange(len(runs)), length)
        suffixes = suffixes[suffixes - at[run[suffixes]] + WINDOW <= n[runs][run[suffixes]]]
        windows = sliding_window_view(symbols.astype(np.uint16), WINDOW)
        same = np.concatenate([(windows[suffixes[i + 1 : i + 50_001]] == windows[suffixes[i : i + 50_000][: len(suffixes) - i - 1]]).all(1) for i in range(0, len(suffixes), 50_000)] or [np.zeros(0, bool)])
        equal = np.flatnonzero(np.append(True, ~same))[: len(suffixes)]
        ids = doc[runs[run[suffixes]]]
        if not len(ids):
            continue
        least = np.repeat(np.minimum.reduceat(ids, equal), np.diff(np.append(equal, len(ids))))
        repeated = suffixes[ids > least]
        owner = runs[run[repeated]]
        found.append((doc[owner], mark[owner], first[owner] + repeated - at[run[repeated]], np.ones(len(owner), np.int64)))
    columns = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 4
    data = [np.frombuffer(column, np.int64) for column in merged(*columns).values()]
    return pd.DataFrame(dict(zip(("doc_id", "mark", "first", "n"), data, strict=True)))


def remove_windows(data: bytes, firsts: np.ndarray, counts: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of ``data`` without the bytes of the given windows, how many went, and in how many spans."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, firsts, 1)
    np.add.at(change, firsts + counts - 1 + WINDOW, -1)
    removed = np.cumsum(change[:-1]) > 0
    spans = int(np.count_nonzero(np.diff(np.append(False, removed).astype(np.int8)) == 1))
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), int(removed.sum()), spans


def remove_repeated_passages(docs: DataFrame, crowd: int = CROWD, as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    With ``as_text``, ``kept`` is text; characters that were cut in two are left out of it.

    Each byte goes that lies in a string of 50 bytes which a document with a smaller doc_id holds too.
    Null texts are empty. Rows without doc_id stay whole and are not compared. Rows that repeat a doc_id
    do not count as earlier than each other. Other columns stay; those of the four names are replaced.
    Up to ``crowd`` open runs of one gram are sorted in one task; the result does not depend on it.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.crc32(text).alias("mark"), text.alias("text"))
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = round_bits(int(spark.conf.get("spark.sql.shuffle.partitions")), characters)
    table = job_dir(spark, "passage_runs", fresh=True)
    packed_runs(texts.select("doc_id", "text"), rounds).groupBy("bucket").applyInPandas(lambda rows: settle_bucket(rows, crowd), RUNS).write.parquet(table)
    runs = spark.read.parquet(table)
    compared = open_texts(texts, runs.where("at is not null and not crowded"), 1 << sum(rounds)).groupBy("bucket").applyInPandas(compare_bucket, "doc_id long, mark long, first long, n long")
    crowded = runs.where("crowded")
    if not crowded.isEmpty():
        compared = compared.union(compare_windows(texts, crowded))
    covered = runs.where("at is null").drop("at", "crowded").union(compared).groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark")).agg(F.collect_list("first").alias("_first"), F.collect_list("n").alias("_n"))

    names = ("kept", "n_bytes", "n_removed", "n_spans")
    kinds = pa.struct([*zip(names, (pa.string() if as_text else pa.binary(), *[pa.int64()] * 3), strict=True)])

    @F.arrow_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for part in ([column[at : at + READ].to_pylist() for column in batch] for batch in batches for at in range(0, len(batch[0]), READ)):
            rows = []
            for text, first, n in zip(*part, strict=True):
                data = text.encode("utf-8", "surrogatepass")
                kept, removed, spans = (data, 0, 0) if first is None else remove_windows(data, np.array(first, np.int64), np.array(n, np.int64))
                rows.append((kept.decode("utf-8", "ignore") if as_text else kept, len(data), removed, spans))
            yield pa.array([dict(zip(names, row, strict=True)) for row in rows], kinds)
        give_back()

    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in names))  # no column of the input can clash
    rows = docs.select(whole.alias("row"), F.col("doc_id").cast("long").alias("id"), F.crc32(text).alias("mark"))
    joined = rows.join(covered, (F.col("id") == F.col("_doc")) & (rows["mark"] == F.col("_mark")), "left")
    return joined.select("row", remove(F.coalesce("row.text", F.lit("")), "_first", "_n").alias("parts")).select("row.*", *(F.col(f"parts.{name}") for name in names))
