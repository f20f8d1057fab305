"""Finds all documents with similar word shingles by a size-aware heavy-light join.

A text can only be like another one if most of its shingles occur elsewhere. One exchange of packed
hashes counts that and leaves few texts. Their sets meet under keys from their rarest shingles:
pairs of shingles for small sets, single shingles (inverted lists) for large ones, with the
boundary where the lists become cheaper than the pairs. Links are verified on the whole sets.

Large groups of near copies would fill the lists with pairs. So each set is first compared with the
set under its keys that has most in common with all others, as an original has with its copies. Only
sets that are still apart then meet in full, each pair once, under its first common shingle, and only if
short sketches of both do not already show that they differ too much.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessioncast.llm.buckets import bucket_slices, digits, round_bits, split_further
from sessioncast.llm.components import connected_components
from sessioncast.llm.memory import HASHED_WORDS, Recent, forget_others, give_back, worker_state
from sessioncast.sources.tables import checkpointed, job_dir

WORDS = 5
PERCENT = 75
PORTION = 1_000_000  # shingles that a task packs at a time
READ = 200  # texts that a task turns from Arrow into Python strings at a time
SKETCH_BITS = 1024


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little", signed=True)


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; fewer words are one run. Words are
    separated by ASCII white space, and A to Z count as lower case."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    values = np.fromiter(map(worker_state(Recent, word_hash, HASHED_WORDS).__getitem__, words), np.int64, len(words)).view(np.uint64)
    if not len(values):
        return values
    n = min(WORDS, len(values))
    runs = np.full(len(values) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ values[i : len(values) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def set_id(values: np.ndarray) -> int:
    """A 64-bit digest; texts with equal sets share it."""
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


#: Hashes as they are sent: how many each set has, the upper half of each, and those known to be repeated.
PACKED = {"owners": np.int64, "counts": np.uint32, "hashes": np.uint32, "shared": np.uint32}
COLUMNS = ("bucket", *PACKED, "doc_ids", "sizes", "ids", "known")
ROWS = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in PACKED), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("known", pa.binary())])

SETS = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("hashes", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64()))])


def pack_by_bucket(bucket: np.ndarray, owner: np.ndarray, hashes: np.ndarray, of_shared: np.ndarray, shared: np.ndarray) -> dict[int, dict]:
    """A row for each bucket that has hashes."""
    rows: dict[int, dict] = {}

    def row(k: int) -> dict:
        return rows.setdefault(k, {"bucket": k, **dict.fromkeys((*PACKED, "known"), b""), "doc_ids": [], "sizes": [], "ids": []})

    order = np.lexsort((owner, bucket))
    bucket, owner, hashes = bucket[order], owner[order], hashes[order]
    new = np.append(True, owner[1:] != owner[:-1])[: len(owner)]
    for k, own in bucket_slices(bucket):
        new[own.start] = True
        heads = np.flatnonzero(new[own]) + own.start
        counts = np.diff(np.append(heads, own.stop)).astype(np.uint32)
        row(k).update(owners=owner[heads].tobytes(), counts=counts.tobytes(), hashes=hashes[own].astype(np.uint32).tobytes())
    order = np.argsort(of_shared, kind="stable")
    for k, own in bucket_slices(of_shared[order]):
        row(k)["shared"] = shared[order[own]].astype(np.uint32).tobytes()
    return rows


def split_hashes(rows: pd.DataFrame, bits: int, nth: int) -> pd.DataFrame:
    """Sends the hashes in ``rows`` on to the buckets of the next round. Rows of documents go along."""
    owners, counts, hashes, shared = (np.frombuffer(b"".join(rows[name]), kind) for name, kind in PACKED.items())
    before = [np.repeat(rows["bucket"].to_numpy(np.int64) << bits, rows[name].str.len().to_numpy() // 4) for name in ("hashes", "shared")]
    out = pack_by_bucket(before[0] + digits(hashes, bits, nth), np.repeat(owners, counts), hashes, before[1] + digits(shared, bits, nth), shared)
    others = rows[rows["known"].str.len() > 0]
    carried = others.assign(bucket=others["bucket"] * (1 << bits), **{name: b"" for name in PACKED})
    return pd.concat([pd.DataFrame([*out.values()], columns=COLUMNS), carried[[*COLUMNS]]])


def pack_portion(described: list[tuple], sets: dict[int, np.ndarray], bits: int) -> pa.RecordBatch:
    """Rows of ``packed`` for documents (doc_id, size, id) and their sets, which are used up."""
    mask = np.uint64((1 << bits) - 1)
    owners = np.array([*sets], np.int64)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), [len(values) for values in sets.values()])
    hashes = np.concatenate([*sets.values()])
    sets.clear()  # all that isn't needed any more goes at once, as portions are large
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = np.append(same, False)[: len(hashes)] | np.append(False, same)[: len(hashes)]
    # What occurs twice here is known to be repeated. It is counted here and sent once, without owner.
    known = np.bincount(owner[repeated], minlength=len(owners))
    shared = ordered[np.append(same, False)[: len(hashes)] & ~np.append(False, same)[: len(hashes)]]
    single, of_single = hashes[~repeated], owners[owner[~repeated]]
    del order, ordered, same, repeated, hashes, owner
    rows = pack_by_bucket((single & mask).astype(np.int16), of_single, (single >> np.uint64(32)).astype(np.uint32), (shared & mask).astype(np.int16), shared >> np.uint64(32))
    ids, sizes, names = zip(*described, strict=True)
    about = {"bucket": int(owners[0]) & int(mask), **dict.fromkeys(PACKED, b""), "doc_ids": list(ids), "sizes": list(sizes), "ids": list(names), "known": np.column_stack([owners, known]).astype(np.int64).tobytes()}
    return pa.RecordBatch.from_pylist([*rows.values(), about], ROWS)


def pack_texts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``packed`` for texts (doc_id, text), of which few are held as Python strings at a time."""
    described, sets, n = [], {}, 0
    for part in (batch[at : at + READ].to_pydict() for batch in batches for at in range(0, len(batch), READ)):
        for doc_id, text in zip(part["doc_id"], part["text"], strict=True):
            values = shingles(text)
            name = set_id(values)
            described.append((doc_id, len(values), name))
            if name not in sets:
                sets[name] = values
                n += len(values)
            if n >= PORTION:
                yield pack_portion(described, sets, bits)
                described, sets, n = [], {}, 0
                give_back()
    if described:
        yield pack_portion(described, sets, bits)


def packed(docs: DataFrame, rounds: list[int]) -> DataFrame:
    """Hashes of all sets by bucket, packed, and a row for each document in one of the buckets."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "bucket long, owners binary, counts binary, hashes binary, shared binary, doc_ids array<long>, sizes array<int>, ids array<long>, known binary"
    return split_further(texts.where("doc_id is not null").mapInArrow(lambda batches: pack_texts(batches, rounds[0]), schema), rounds, split_hashes)


def pack_counts(bucket: np.ndarray, owners: np.ndarray, repeats: np.ndarray) -> pd.DataFrame:
    """A row for each bucket of owners, with how many repeated hashes were found for each of them."""
    order = np.argsort(bucket, kind="stable")
    owners, repeats = owners[order].astype(np.int64), repeats[order].astype(np.uint32)
    return pd.DataFrame([(k, owners[own].tobytes(), repeats[own].tobytes()) for k, own in bucket_slices(bucket[order])], columns=["bucket", "owners", "repeats"])


def unpack_counts(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(rows["owners"]), np.int64), np.frombuffer(b"".join(rows["repeats"]), np.uint32)


def split_counts(rows: pd.DataFrame, bits: int, nth: int) -> pd.DataFrame:
    """Sends packed counts on to the buckets of the next round."""
    owners, repeats = unpack_counts(rows)
    before = np.repeat(rows["bucket"].to_numpy(np.int64) << bits, rows["owners"].str.len().to_numpy() // 8)
    return pack_counts(before + digits(owners, bits, nth), owners, repeats)


def add_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """The sum for each owner in a bucket."""
    owners, repeats = unpack_counts(rows)
    ids, at = np.unique(owners, return_inverse=True)
    return pd.DataFrame({"id": ids, "repeats": np.bincount(at, repeats, len(ids)).astype(np.int64)})


def count_repeats(rows: pd.DataFrame, bits: int) -> pd.DataFrame:
    """For each owner, how many of the bucket's hashes another set has too, packed by owner; and the documents' rows.

    A set has hashes in many buckets, so rows of single owners would grow faster than the corpus.
    """
    forget_others()

    def joined(column: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[column]), kind)

    def gathered(lists: pd.Series) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)

    hashes, shared = joined("hashes", np.uint32), np.unique(joined("shared", np.uint32))
    owner = np.repeat(joined("owners", np.int64), joined("counts", np.uint32))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    first = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]  # copies of a set count once
    hashes, owner = hashes[first], owner[first]
    same = hashes[1:] == hashes[:-1]
    repeated = np.append(same, False)[: len(hashes)] | np.append(False, same)[: len(hashes)]
    repeated |= np.isin(hashes, shared)
    known = joined("known", np.int64).reshape(-1, 2)
    counted, at = np.unique(owner[repeated], return_inverse=True)
    owners, repeats = np.concatenate([counted, known[:, 0]]), np.concatenate([np.bincount(at, minlength=len(counted)), known[:, 1]])
    owners, repeats = owners[repeats > 0], repeats[repeats > 0]
    documents = pd.DataFrame({"doc_id": gathered(rows["doc_ids"]), "n": gathered(rows["sizes"]), "id": gathered(rows["ids"])})
    found = pd.concat([pack_counts(digits(owners, bits, 0), owners, repeats), documents.astype("Int64")])
    return found.astype({"bucket": "Int64"})[["bucket", "owners", "repeats", "doc_id", "n", "id"]]


def prefix_length(n: Column, share: int = 1) -> Column:
    """So many of the rarest shingles hold at least ``share`` common ones of any similar pair."""
    return (n - F.ceil(n * PERCENT / 100) + share).cast("int")


def difference_sketch(values: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` remainders, whether an odd number of hashes has it, as 64-bit integers.

    Two sketches differ in at most as many bits as the sets have different elements.
    """
    odd = np.bincount((values % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def ranked_sets(sets: DataFrame) -> DataFrame:
    """Sets (id, n, hashes) that can be similar to another one, with their rarest shingles in ``rare``, rarest first.

    ``shared`` counts a set's shingles that another set has, and ``common`` is how many sets have one on
    average: the text that near copies were made from has the most in common with them.
    """
    members = sets.select("id", "n", F.explode("hashes").alias("hash"))
    frequency = members.groupBy("hash").agg(F.count("*").alias("sets"))
    ranked = members.join(frequency, "hash").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("sets", "hash"))).alias("ranked"), F.count_if(F.col("sets") > 1).alias("shared"), F.avg("sets").alias("common")
    )
    ranked = ranked.where(F.col("shared") * 100 >= F.col("n") * PERCENT)
    return checkpointed(ranked.select("id", "n", "shared", "common", F.slice("ranked", 1, prefix_length(F.col("n"), 2)).alias("rare")))


def listed_shingles() -> Column:
    """Those shingles of a ranked set of which any similar set has at least one in its own list."""
    return F.filter(F.slice("rare", 1, prefix_length(F.col("n"))), lambda x: x["sets"] > 1)["hash"]


def keyed(ranked: DataFrame) -> DataFrame:
    """Keys under which similar sets meet, and whether each is a list of single shingles."""
    # The cost of pairs of shingles, and of scanning the lists of single ones, by doubling size.
    length = F.size("rare")
    costs = ranked.groupBy(F.floor(F.log2("n")).alias("band")).agg(
        F.sum(length * (length - 1) / 2).alias("pairs"), F.sum(F.aggregate("rare", F.lit(0.0), lambda total, x: total + x["sets"])).alias("lists")
    ).orderBy("band").collect()
    boundary = 2 ** next((row["band"] for row in costs if row["pairs"] > row["lists"]), 40)
    hashes = F.filter(F.col("rare"), lambda x: x["sets"] > 1)["hash"]
    pairs = F.flatten(F.transform(hashes, lambda x, i: F.transform(F.slice(hashes, i + 2, length), lambda y: F.xxhash64(x, y))))
    about = ("id", "n", "shared", "common")
    light = ranked.where(F.col("n") < boundary).select(*about, F.explode(pairs).alias("key"), F.lit(False).alias("listed"))
    heavy = ranked.where(F.col("n") * 100 >= boundary * PERCENT).select(*about, F.explode(listed_shingles()).alias("key"), F.lit(True).alias("listed"))
    return light.union(heavy)


def possible(a: str, b: str) -> Column:
    """Whether sets of these sizes, with so many shingles that any other set has, can be similar."""
    both = F.least(f"shared_{a}", f"shared_{b}")
    return both * 100 >= (F.col(f"n_{a}") + F.col(f"n_{b}") - both) * PERCENT


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (a, b) whose whole sets are similar."""
    a, b = (sets.select(F.col("id").alias(x), F.col("hashes").alias(f"of_{x}")) for x in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(both * 100 >= (F.size("of_a") + F.size("of_b") - both) * PERCENT).select("a", "b")


def hub_pairs(keys: DataFrame, by: list[str]) -> DataFrame:
    """For each value of ``by``, the two best pairs (a, b) of a set and the most common set under one of its keys."""
    fields = ("id", "n", "shared", "common", "group")
    hubs = keys.groupBy("listed", "key").agg(F.max(F.struct("common", "id", "n", "shared", "group")).alias("hub"))
    hubs = hubs.select("listed", "key", *(F.col(f"hub.{c}").alias(f"{c}_y") for c in fields))
    own = keys.select("listed", "key", *(F.col(c).alias(f"{c}_x") for c in fields))
    near = own.join(hubs, ["listed", "key"]).where((F.col("group_x") != F.col("group_y")) & possible("x", "y"))
    pair = F.struct(F.col("id_x").alias("a"), F.col("id_y").alias("b"))
    counted = near.groupBy(pair.alias("pair"), "group_x", "group_y").agg(F.count("*").alias("keys"), F.first(F.col("common_x") + F.col("common_y")).alias("common"))
    best = F.array(*(F.max_by("pair", F.struct(value, "pair")) for value in ("common", "keys")))
    return counted.groupBy(*by).agg(F.array_distinct(best).alias("best")).select(F.explode("best").alias("pair")).select("pair.*").distinct()


def still_apart(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """Those keys under which sets of different ``groups`` (id, component) meet, with the ``group`` of each set and the key's ``main`` one."""
    labelled = checkpointed(keys.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"))
    apart = labelled.groupBy("listed", "key").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.mode("group").alias("main")).where("least <> most").select("listed", "key", "main")
    return labelled.join(apart, ["listed", "key"])


def remaining_pairs(ranked: DataFrame, sets: DataFrame, apart: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in ``apart`` that may be similar and are in different groups, each once."""
    held = ranked.join(apart.select("id").distinct(), "id").select("id", "n", "shared", listed_shingles().alias("list"))
    lists = still_apart(held.select("id", F.explode("list").alias("key"), F.lit(True).alias("listed")), groups)
    members = held.join(sets.select("id", "sketch"), "id")  # only what still meets another group carries its list and sketch
    fields = ("id", "n", "shared", "sketch", "list", "group", "main")
    dealt = lists.join(members, "id").select("key", *fields).repartition("key")  # both sides of the join read this exchange
    x, y = (dealt.select("key", *(F.col(c).alias(f"{c}_{side}") for c in fields)) for side in "xy")
    different = F.aggregate(F.zip_with("sketch_x", "sketch_y", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits)
    # Of two groups one is not the main group under the key, so members of that one never meet each other.
    rest = x.join(y, "key").where(
        (F.col("group_y") != F.col("main_y")) & ((F.col("group_x") == F.col("main_x")) | (F.col("id_x") < F.col("id_y"))) & (F.col("group_x") != F.col("group_y")) & possible("x", "y")
        & (F.get(F.array_intersect("list_x", "list_y"), 0) == F.col("key"))
        & (different * (100 + PERCENT) <= (F.col("n_x") + F.col("n_y")) * (100 - PERCENT))
    )
    return rest.select(F.col("id_x").alias("a"), F.col("id_y").alias("b")).distinct()


def link_sets(sets: DataFrame) -> DataFrame:
    """``id`` and ``component`` of all sets (id, n, hashes, sketch) that are similar to another one."""
    ranked = ranked_sets(sets)
    keys = checkpointed(keyed(ranked))
    # Of the hubs it can be similar to, each set is compared with the most common one and with the one it
    # shares most keys with. Then one such pair is tried for every two groups that still meet.
    links = checkpointed(verified(hub_pairs(keys.withColumn("group", F.col("id")), ["group_x"]), sets))
    apart = still_apart(keys, connected_components(links))
    links = checkpointed(links.union(verified(hub_pairs(apart, ["group_x", "group_y"]), sets)))
    groups = connected_components(links)
    further = verified(remaining_pairs(ranked, sets, still_apart(keys, groups), groups), sets)
    return connected_components(links.union(further))


def hashed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets (id, n, hashes, sketch) of texts (doc_id, text, id), of which few are held as Python strings at a time."""
    for part in (batch[at : at + READ].to_pydict() for batch in batches for at in range(0, len(batch), READ)):
        sets = [(name, values) for name, values in zip(part["id"], map(shingles, part["text"]), strict=True) if set_id(values) == name]  # a doc_id may occur with other texts
        rows = [{"id": name, "n": len(values), "hashes": values.view(np.int64), "sketch": difference_sketch(values)} for name, values in sets]
        yield pa.RecordBatch.from_pylist(rows, SETS)
    give_back()


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over similar documents).

    Documents are linked if their sets of shingles have a Jaccard similarity of 0.75 or more. Texts without
    words, null ones too, are linked with nothing. Rows without doc_id are left out; rows that repeat a
    doc_id are compared each. Other columns are ignored.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    rounds = round_bits(partitions, characters)
    table = job_dir(spark, "shingle_repeats", fresh=True)
    schema = "bucket long, owners binary, repeats binary, doc_id long, n long, id long"
    packed(docs, rounds).groupBy("bucket").applyInPandas(lambda rows: count_repeats(rows, rounds[0]), schema).write.parquet(table)
    found = spark.read.parquet(table)
    documents = found.where("doc_id is not null").select("doc_id", "n", "id")
    counts = split_further(found.where("owners is not null").select("bucket", "owners", "repeats"), rounds, split_counts)
    repeats = counts.groupBy("bucket").applyInPandas(add_counts, "id long, repeats long")
    classes = documents.where("n > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"))
    chosen = classes.join(repeats, "id").where(F.col("repeats") * 100 >= F.col("n") * PERCENT).select("id", "doc_id")

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id")
    table = job_dir(spark, "shingle_sets", fresh=True)
    texts.mapInArrow(hashed_sets, "id long, n long, hashes array<long>, sketch array<long>").dropDuplicates(["id"]).write.parquet(table)
    groups = link_sets(spark.read.parquet(table))
    first = classes.join(groups, "id").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = classes.join(groups, "id", "left").join(first, "component", "left").select("id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return documents.join(linked, "id", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
