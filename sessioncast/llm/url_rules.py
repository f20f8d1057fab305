"""Allows or blocks URLs by pattern rules that are indexed by their rarest literal token.

A rule names a host (its subdomains included) and the start of a path. Of the labels and folders it
spells out in full, the one that the fewest URLs hold becomes its key. A URL's own tokens then fetch
the few rules that can fit it, and only their regular expressions run.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __post_init__(self):
        if not self.host or "/" in self.host or not self.path.startswith("/"):
            raise ValueError(f"a rule needs a host, and a path that starts with a slash: {self}")

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def pattern(self) -> str:
        return rf"(?:[^/]*\.)?{re.escape(self.text)}"

    @property
    def tokens(self) -> list[str]:
        """Literals that every fitting URL holds as whole tokens; text after the last slash may go on."""
        return url_tokens(self.host, self.path[: self.path.rindex("/") + 1])


def url_tokens(host: str, path: str) -> list[str]:
    """Labels of the host, and the folders of the path, marked by a leading slash."""
    return [label for label in host.split(".") if label] + [f"/{folder}" for folder in path.split("/")[:-1] if folder]


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host, with A to Z lower-cased, and path; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, CAPITALS, CAPITALS.lower()), path


def token_counts(parts: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """In how many rows each of the rules' tokens occurs."""
    wanted = frozenset(tokens)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for host, path in zip(batch["host"], batch["path"], strict=True):
                found.update(wanted.intersection(url_tokens(host, path)))
        yield pd.DataFrame(found.items(), columns=["token", "n"])

    counts = parts.mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {row["token"]: row["n"] for row in counts.collect()}  # at most one row for each token of the rules


def index_rules(rules: Sequence[UrlRule], counts: dict[str, int]) -> dict[str, list[tuple[re.Pattern, UrlRule]]]:
    """Rules by their rarest token, the longest first."""
    index = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: (-len(rule.text), rule.text, rule.verdict)):
        index[min(rule.tokens, key=lambda token: (counts.get(token, 0), token))].append((re.compile(rule.pattern), rule))
    return dict(index)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, the longest rule that fits (null if none does) and its verdict.

    A URL that no rule fits, a null one among them, gets ``default``. Of equal rules with different
    verdicts the alphabetically first counts. Rows stay as they are, repeated ones too; columns of
    ``pages`` named host, path, rule or verdict are replaced.
    """
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    index = index_rules(rules, token_counts(pages.select("host", "path"), {t for rule in rules for t in rule.tokens}))

    def longest(host: str, path: str) -> tuple[str | None, str]:
        found = [next(((rule for pattern, rule in index[token] if pattern.match(host + path))), None) for token in url_tokens(host, path) if token in index]
        best = max(filter(None, found), key=lambda rule: len(rule.text), default=None)
        return (best.text, best.verdict) if best else (None, default)

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([longest(*parts) for parts in zip(hosts, paths, strict=True)], columns=["rule", "verdict"])

    found = judged("host", "path")
    return pages.withColumn("_found", found).withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")
