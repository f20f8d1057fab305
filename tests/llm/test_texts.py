"""Operators on texts against brute-force versions, library tokenizers and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessioncast.llm import buckets, byte_bpe, credentials, fingerprints, neighbours, packing, passages, quality, similarity_join
from sessioncast.llm.components import connected_components
from sessioncast.llm.suffix_array import suffix_arrays

DOCUMENTS = "doc_id long, text string, lang string, kept string, component string"
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Invented documents: near and exact copies, shared passages, odd rows and clashing extra columns."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiourstnl", k=rng.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(12):
        base = rng.choices(words, k=rng.randint(30, 90))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=60))
    rows += [f"{' '.join(rng.choices(words, k=40))}\n{passage}. {rng.choice(words)}" for _ in range(6)]
    rows += [None, "", " \t ", "one", "One", "two words", "é" * 80, "é" * 90, "a" * 300, "x y " * 5000, rows[0], rows[0].upper()]
    rng.shuffle(rows)
    return [(3 * i, text, "en", "extra", "extra") for i, text in enumerate(rows)]


def test_suffix_arrays_sort_every_text():
    rng = random.Random(2)
    for _ in range(300):
        parts = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(rng.randint(1, 4))]
        starts = np.cumsum([0, *map(len, parts[:-1])])
        found = suffix_arrays(np.frombuffer("".join(parts).encode(), np.uint8).astype(np.int64), starts)
        expected = [s + i for s, part in zip(starts, parts, strict=True) for i in sorted(range(len(part)), key=lambda i, part=part: part[i:])]
        assert found.tolist() == expected


@pytest.mark.parametrize("crowd", [passages.CROWD, 1])
def test_repeated_passages_match_brute_force(spark, texts, crowd):
    docs = spark.createDataFrame([*texts, (None, texts[0][1], None, None, None)], DOCUMENTS)
    found = {row["doc_id"]: row for row in passages.remove_repeated_passages(docs, crowd).collect()}
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in texts:
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc_id) < doc_id:
                removed[i : i + 50] = True
        row = found[doc_id]
        assert bytes(row["kept"]) == np.frombuffer(data, np.uint8)[~removed].tobytes()
        assert (row["n_bytes"], row["n_removed"]) == (len(data), removed.sum())
        assert row["component"] == "extra"
    assert found[None]["n_removed"] == 0
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [[("one", 1), ("two", 2)], [("", 1), ("x" * 49, 2)], [("ab " * 700_000, 1), ("short", 2)]])
def test_short_texts_and_clashing_columns_survive_passage_removal(spark, rows):
    docs = spark.createDataFrame([(2**60 + i, text, f"e{i}", i) for text, i in rows], "doc_id long, text string, _id string, _mark int").coalesce(1)
    found = passages.remove_repeated_passages(docs).collect()
    assert {(r.doc_id, r.text, r._id, r._mark, bytes(r.kept).decode(), r.n_removed) for r in found} == {(2**60 + i, text, f"e{i}", i, text, 0) for text, i in rows}


@pytest.mark.parametrize("splits", [[1], [2, 1], [1, 2, 2]])
def test_rounds_of_splitting_change_no_result(spark, monkeypatch, texts, splits):
    docs = spark.createDataFrame(texts, DOCUMENTS).repartition(3)
    expected = [operator(docs).drop("text").collect() for operator in (passages.remove_repeated_passages, similarity_join.similar_documents)]
    for module in (passages, similarity_join):
        monkeypatch.setattr(module, "round_bits", lambda *_: splits)
    for operator, rows in zip((passages.remove_repeated_passages, similarity_join.similar_documents), expected, strict=True):
        assert sorted(operator(docs).drop("text").collect()) == sorted(rows)


def test_rows_sent_grow_with_the_text():
    assert [buckets.round_bits(8, 0), buckets.round_bits(200, 10**9), sum(buckets.round_bits(8, 10**12))] == [[3], [8], 18]
    assert max(buckets.round_bits(8, 10**14)) <= buckets.ROUND_BITS


def test_runs_of_a_common_line_do_not_meet_in_one_task(spark, monkeypatch):
    rng = random.Random(3)
    line = "This line stands at the top of every document and is longer than a window. "
    rows = [(i, line + "".join(rng.choices("abcdefgh ", k=80))) for i in range(60)]
    together = Counter()
    compare = passages.open_texts

    def counted(texts, runs, buckets):
        for run in runs.collect():
            gram = run["first"] + run["at"]
            together[rows[run["doc_id"]][1][gram : gram + passages.GRAM]] += 1
        return compare(texts, runs, buckets)

    monkeypatch.setattr(passages, "open_texts", counted)
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), crowd=20).collect()
    assert max(together.values()) <= 20
    assert all(row["n_removed"] >= len(line) for row in found if row["doc_id"]) and sum(row["n_removed"] == 0 for row in found) == 1


def test_similar_documents_match_brute_force(spark, texts):
    found = {row["doc_id"]: tuple(row)[1:] for row in similarity_join.similar_documents(spark.createDataFrame(texts, DOCUMENTS)).collect()}
    sets, group = {}, {}
    for doc_id, text, *_ in texts:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        group[doc_id] = doc_id
        for other in list(group):
            both = len(sets[doc_id] & sets[other])
            if other != doc_id and both and 100 * both >= 75 * len(sets[doc_id] | sets[other]):
                old, new = sorted((group[doc_id], group[other]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    assert found == {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}
    assert similarity_join.similar_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_counts_of_repeated_shingles_grow_with_buckets_not_with_sets(spark):
    rng = random.Random(5)
    common = [" ".join(rng.choices("abcdefghijkl", k=60)) for _ in range(20)]
    docs = spark.createDataFrame([(i, f"{common[i % 20]} {common[i * 7 % 20]} own{i}") for i in range(400)], "doc_id long, text string").coalesce(1)
    rows = similarity_join.packed(docs, [4]).toPandas()
    found = pd.concat([similarity_join.count_repeats(own, 4) for _, own in rows.groupby("bucket")])
    counts = found[found["owners"].notna()]
    assert found["doc_id"].notna().sum() == 400 and len(counts) <= 16 * 16
    totals = pd.concat([similarity_join.add_counts(own) for _, own in counts.groupby("bucket")]).set_index("id")["repeats"]
    sets = [similarity_join.shingles(row["text"]) for row in docs.collect()]
    owners = Counter(value for values in {similarity_join.set_id(values): values for values in sets}.values() for value in values.tolist())
    assert totals.to_dict() == {similarity_join.set_id(values): sum(owners[value] > 1 for value in values.tolist()) for values in sets}


def test_components_follow_long_paths(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_byte_bpe_equals_the_library_and_round_trips(spark, texts):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    bpe = byte_bpe.ByteBpe.from_file(path)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = random.Random(1)
    odd = ["".join(rng.choices("'streveld   \n\t1é二!-\x1c🙂²", k=rng.randint(0, 25))) for _ in range(2000)] + ["-" * 3000, "ab" * 900]
    for text in odd:
        ids, _ = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    for row in byte_bpe.token_digests(spark.createDataFrame(texts, DOCUMENTS), path).join(spark.createDataFrame(texts, DOCUMENTS), "doc_id").collect():
        assert row["n_tokens"] == len(library.encode_ordinary(row["text"] or ""))
        assert row["decoded_sha256"] == hashlib.sha256((row["text"] or "").encode()).hexdigest()


def test_packing_is_gapless_and_keeps_every_id(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(spark.createDataFrame(texts, DOCUMENTS), path, length=64, with_ids=True).toPandas()
    for doc_id, text, *_ in texts:
        pieces = found[found["doc_id"] == doc_id].sort_values("piece")
        assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 64
    assert found["sequence_id"].nunique() <= 1.02 * found["length"].sum() / 64 + 1
    assert packing.pack_documents(spark.createDataFrame([], DOCUMENTS), path).count() == 0


def test_two_tighter_documents_replace_the_smallest():
    counts = np.zeros(11, int)
    counts[[7, 2, 3, 1]] = 1, 1, 0, 0
    assert packing.best_two_fit(counts) == [(1, {7: 1, 2: 1})]
    counts = np.zeros(101, int)
    counts[[60, 35, 20, 19]] = 1, 1, 1, 1
    assert packing.best_two_fit(counts)[0] == (1, {60: 1, 20: 1, 19: 1})


def test_fingerprints_estimate_and_merge():
    rng = random.Random(3)
    a, b = ("".join(rng.choices("abcdefgh ", k=20_000)) for _ in range(2))
    joined = a + b[:10_000]
    sets = [set(fingerprints.shingle_hashes(x).tolist()) for x in (a, joined)]
    prints = [fingerprints.fingerprint(x) for x in (a, joined)]
    assert abs(fingerprints.resemblance(*prints) - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.15
    assert fingerprints.containment(*prints) > 0.8
    assert abs(fingerprints.distinct_shingles(prints[1]) / len(sets[1]) - 1) < 0.3
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(prints[0])), prints[0])
    assert fingerprints.resemblance(fingerprints.fingerprint(""), fingerprints.fingerprint("")) == 1


def test_every_row_sees_its_successor(spark):
    rows = [(i, f"text {i}") for i in (5, 1, 9, 3, 7, 2)] + [(7, "again"), (None, "none")]
    for partitions in (1, 3):
        found = neighbours.with_next(spark.createDataFrame(rows, "doc_id long, text string"), lambda df: df, "doc_id string, text string, next_text string", partitions)
        order = ["none", "text 1", "text 2", "text 3", "text 5", "again", "text 7", "text 9"]
        assert {row["text"]: row["next_text"] for row in found.collect()} == dict(zip(order, [*order[1:], order[0]], strict=True))


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials for this test only.
    rng = random.Random(4)
    hexes = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(30)]
    rows = [(i, f'the words around token = "{value}" and after', "en", "", "") for i, value in enumerate(hexes)]
    rows += [(100 + i, f"card {rng.randrange(10**15, 10**16)} of the words", "en", "", "") for i in range(30)]
    rows += [(200, None, None, None, None), (201, "", "", "", ""), (None, f"password={hexes[0]}", "", "", "")]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = credentials.find_secrets(docs)
    verdicts = defaultdict(set)
    for row in found.collect():
        text = next(text for doc_id, text, *_ in rows if doc_id == row["doc_id"])
        assert text[row["start"] : row["start"] + row["length"]] == row["candidate"]
        verdicts[row["is_secret"]].add(row["doc_id"])
    assert verdicts == {True: {*range(30), None}, False: set(range(100, 130))}
    clean = {row["doc_id"]: row["text"] for row in credentials.redact_secrets(docs, found).collect()}
    assert clean[0] == 'the words around token = "[SECRET]" and after' and clean[None] == "password=[SECRET]"
    assert clean[100] == rows[30][1] and clean[200] is None
    assert credentials.find_secrets(docs.where(F.lit(False))).count() == 0


def test_assigned_values_of_any_shape_are_secrets(spark):
    # Made-up credentials for this test only.
    rng = random.Random(6)
    values = {
        'password = "{}"': "Tr0ub4dor3", "the password: {}, he said": "hunter2", "DB_PASSWORD_PROD='{}' a": "p@ss w0rd!", '{{"api_key": "{}"}}': "QwErTyUiOpAsDfGhJkLz",
        "secretKey={} a": "x$9-#fé~(k", 'pwd = "{}"': 'a\\"b', "MY_TOKEN_0123456789 = {}": "kd8", "auth: Bearer {}": "zxcvQWER",
    }
    rows = [(i, "a line a " + form.format(value), "", "", "") for i, (form, value) in enumerate(values.items())]
    rows += [(100 + i, f"card {rng.randrange(10**15, 10**16)} of the author: Jane, tokens: 5", "", "", "") for i in range(20)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = credentials.find_secrets(docs).cache()
    secrets = {(row["doc_id"], row["candidate"]) for row in found.collect() if row["is_secret"]}
    assert secrets >= set(enumerate(values.values())) and all(doc_id < 100 for doc_id, _ in secrets)
    clean = {row["doc_id"]: row["text"] for row in credentials.redact_secrets(docs, found).collect()}
    assert clean[0] == 'a line a password = "[SECRET]"' and clean[1] == "a line a the password: [SECRET], he said"
    assert clean[4] == "a line a secretKey=[SECRET] a" and clean[100] == rows[len(values)][1]


def test_keys_with_slashes_and_dots_are_recalled(spark):
    # Made-up keys for this test only.
    rng = random.Random(7)

    def key(n: int, more: str = "+/") -> str:
        return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789" + more, k=n))

    def block(kind: str) -> str:
        return f"-----BEGIN {kind}-----\n" + "\n".join(key(64) for _ in range(12)) + f"\n-----END {kind}-----"

    kinds = {
        "named": lambda: ("secret_key = ", key(19) + "/" + key(20)),
        "unnamed": lambda: ("then he wrote ", key(19) + "/7" + key(19)),
        "web token": lambda: ("Authorization: Bearer ", f"eyJ{key(30, '_-')}.eyJ{key(60, '_-')}.{key(43, '_-')}"),
        "block": lambda: ("the file\n", block("RSA PRIVATE KEY")),
        "path": lambda: ("see ", f"usr/share/{rng.choice(['doc', 'fonts', 'icons'])}/pack-{rng.randrange(10**6)}/readme"),
        "certificate": lambda: ("the file\n", block("CERTIFICATE")),
    }
    rows, expected = [], {}
    for i in range(240):
        kind = list(kinds)[i % 6]
        before, value = kinds[kind]()
        rows.append((i, f"a line of words {before}{value} and more", "", "", ""))
        expected[i] = kind, value
    found = credentials.find_secrets(spark.createDataFrame(rows, DOCUMENTS)).where("is_secret").collect()
    hits = defaultdict(int)
    for row in found:
        hits[expected[row["doc_id"]][0]] += row["candidate"] == expected[row["doc_id"]][1]
    assert hits == {"named": 40, "unnamed": 40, "web token": 40, "block": 40}, dict(hits)


def test_word_cache_splits_like_the_tokenizer():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("a\x1cb c\x85d e", "İs ΑΣ ΑΣ, é́ é ́x", "Don't, WORD; straße. À!", "\x01 \x01a b", "<|endoftext|> x", "<|EndOfText|> x", "A Word, <|ENDOFTEXT|>. B"):
        assert np.frombuffer(next(tokens.encode([text])), "<u4").tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_few_texts_are_unpacked_at_a_time():
    texts = [f"{i} " + "word " * 4000 for i in range(2000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(2000)], "text": texts})
    size = sum(map(len, texts))
    del texts
    tracemalloc.start()
    rows = [row for part in similarity_join.pack_texts(iter([batch]), 4) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(doc_id for row in rows for doc_id in row["doc_ids"]) == [*range(2000)]
    assert peak < size / 2


def test_closing_marks_do_not_make_new_words():
    tokens = packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    marks = [".***", ",!!", "$$$", ")."]
    rng = random.Random(8)
    texts = ["".join(rng.choices("abSTé\xdf'.,*<|>-_5\xb2 \n", k=rng.randint(0, 30))) for _ in range(3000)]
    expected = [tokens.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(texts)] == expected
    apart = b"".join(tokens.encode([" ".join(f"zebra {mark}" for mark in marks)]))
    tokens.tokenizer = None  # all parts are known by now
    assert b"".join(tokens.encode([" ".join(f"Zebra{mark}" for mark in marks)])) == apart


def test_characters_cut_in_two_are_left_out_of_text(spark):
    """The second bytes of é and ũ are equal, so the common passage begins within a character."""
    passage = "".join(random.Random(3).choices("abcdefgh ", k=70))
    docs = spark.createDataFrame([(1, "é" + passage), (2, "é!ũ" + passage), (3, None)], "doc_id long, text string")
    found = {row["doc_id"]: row["kept"] for row in passages.remove_repeated_passages(docs, as_text=True).collect()}
    assert found == {1: "é" + passage, 2: "é!", 3: ""}


def test_ids_stay_exact_beside_a_null(spark):
    rows = [(2**60 + 1, "one two three"), (None, "four five"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    folder = os.environ["TOKENIZER_DIR"]
    results = [packing.pack_documents(docs, os.path.join(folder, "word_bpe_49k.json")), byte_bpe.token_digests(docs, os.path.join(folder, "byte_bpe_50k.tiktoken")), quality.document_statistics(docs)]
    for found in results:
        assert {row["doc_id"] for row in found.collect()} == {2**60 + 1, None, 7}
