"""Line splitting rules, first-copy deduplication and the approximate jobs' error bounds."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sessioncast.plans import play_sessions as P
from sessioncast.plans import sketches as K
from sessioncast.sources.plays import valid_plays
from tests.conftest import data_dir

T = "\t"


def _lines(spark, texts, received=None):
    received = received or [dt.datetime(2024, 7, 2, 0, 0)] * len(texts)
    rows = [(i + 1, "f.tsv", i + 1, received[i], t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, received_at timestamp, line string")


@pytest.fixture(scope="module")
def exact(spark):
    plays = valid_plays(spark.read.parquet(data_dir("sf0.01") + "/plays.parquet"), keep=("track_id",))
    return plays


def test_approx_distinct_listeners_within_bound(spark, exact):
    approx = {r.date: r.listeners for r in K.approx_daily_distinct_listeners(spark, data_dir("sf0.01")).collect()}
    truth = exact.groupBy(F.date_from_unix_date(F.floor(F.col("sec") / 86400).cast("int")).alias("d")).agg(
        F.count_distinct("user_id").alias("n")
    )
    rows = truth.collect()
    assert len(rows) == len(approx)
    for r in rows:
        assert abs(approx[r.d] - r.n) <= 0.05 * r.n


def test_approx_tracks_within_bound(spark, exact):
    approx = {r.user_id: r.distinct_tracks for r in K.approx_distinct_tracks_per_listener(spark, data_dir("sf0.01")).collect()}
    for r in exact.groupBy("user_id").agg(F.count_distinct("track_id").alias("n")).collect():
        assert abs(approx[r.user_id] - r.n) <= 0.05 * r.n


def test_approx_quantiles_rank_error(spark):
    sizes = sorted(r.play_count for r in P.session_summary(spark, data_dir("sf0.01")).select("play_count").collect())
    n = len(sizes)
    for r in K.approx_session_size_quantiles(spark, data_dir("sf0.01")).collect():
        positions = [i + 1 for i, v in enumerate(sizes) if v == r.play_count]
        assert positions and min(abs(p - r.level * n) for p in positions) <= 0.01 * n


def test_heavy_listeners_bounds(spark, exact):
    n = exact.count()
    counts = {r.user_id: r.c for r in exact.groupBy("user_id").agg(F.count("*").alias("c")).collect()}
    got = {r.user_id: r.plays for r in K.approx_heavy_listeners(spark, data_dir("sf0.01")).collect()}
    for user, c in counts.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.009 * n:
            assert user not in got
    for user, est in got.items():
        assert abs(est - counts[user]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimate_jobs_match_exact_sql(spark, scale):
    from sessioncast.plans import play_sessions_sql as Q
    from tests.conftest import assert_same_rows, duck

    tables = data_dir(scale)
    assert_same_rows(K.approx_daily_distinct_listeners(spark, tables), duck(tables), Q.APPROX_DAILY_DISTINCT_LISTENERS_SQL)
    assert_same_rows(K.approx_distinct_tracks_per_listener(spark, tables), duck(tables), Q.APPROX_DISTINCT_TRACKS_PER_LISTENER_SQL)
    assert_same_rows(K.approx_heavy_listeners(spark, tables), duck(tables), Q.APPROX_HEAVY_LISTENERS_SQL)
