"""Counts against plain versions, and verdicts on invented texts."""

from __future__ import annotations

import random
import re

from sessioncast.llm import text_rules


def brute_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_plain_counts_match_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", "é", "\x85", " ", " ", "\n", "\t", "#", "[", "😀", "a b a b a b a b a "], k=rng.randint(0, 60)))
        assert text_rules.plain_counts(text) == brute_counts(text)


def test_distance_of_distributions():
    p, q = (text_rules.np.array(x, float) for x in ([1, 0], [0, 1]))
    assert (text_rules.distance(p, p), text_rules.distance(p, q)) == (0, 1)


def test_texts_unlike_their_language_are_dropped(spark):
    """Two invented languages; some texts shout, are full of symbols or use words that the language hasn't."""
    rng = random.Random(6)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)] for lang, letters in {"xa": "aeioumnrst", "xb": "aouwzkgjdé"}.items()}

    def prose(lang: str, n: int) -> list[str]:
        return [words[lang][min(int(rng.expovariate(0.05)), 299)] for _ in range(n)]

    rows = [(i, " ".join(prose("xa" if i % 2 else "xb", rng.randint(25, 400))) + ".", "xa" if i % 2 else "xb", "extra") for i in range(300)]
    poor = [" ".join(word.upper() + "!!" for word in prose("xa", 100)), " | ".join(prose("xa", 100)), " ".join(prose("xb", 300))]
    rows += [(1000 + i, text, "xa", "extra") for i, text in enumerate(poor)]
    rows += [(2000, None, "xa", None), (2001, "", None, None), (2002, rows[1][1], None, None), (2003, "a " * 200_000, "xa", None), (None, rows[0][1], "xb", None), (2004, "a few words", "new", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string").repartition(5)
    found = {row["doc_id"]: row for row in text_rules.judge_texts(docs, text_rules.language_references(docs)).collect()}
    assert sum(found[i]["kept"] for i in range(300)) >= 298
    assert [found[1000 + i]["kept"] for i in range(3)] == [False] * 3
    assert [found[1000 + i]["base_failed"] for i in range(3)] == [False] * 3
    assert found[2002]["kept"] and found[None]["kept"]
    assert [found[i]["base_failed"] for i in (2000, 2001, 2003, 2004)] == [True] * 4
    assert (found[2003]["n_words"], found[2003]["n_repeat_words"]) == (200_000, 200_000)
    empty = docs.limit(0)
    assert text_rules.judge_texts(empty, text_rules.language_references(empty)).count() == 0
