"""Hand-made edge cases for sessionization, top users and gap filling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessioncast.functions.lines import PLAY_FIELDS
from sessioncast.operators import series as S
from sessioncast.operators import sessions as SS
from sessioncast.plans import top_user as T
from sessioncast.plans.play_sessions import play_fragments
from sessioncast.sources.plays import valid_plays

# Listener plays built for the test: (user, time text, expected session id).
EDGE_PLAYS = [
    ("a", "2024-03-01T10:00:00Z", 1),  # first play
    ("a", "2024-03-01T10:20:00Z", 1),  # exactly 1200 s later
    ("a", "2024-03-01T10:40:01Z", 2),  # 1201 s later
    ("a", "2024-03-01T10:40:01Z", 2),  # repeated time
    ("a", "2024-03-01T23:55:00Z", 3),  # before midnight
    ("a", "2024-03-02T00:05:00Z", 3),  # same session on the next day
    ("a", "2024-03-04T09:00:00Z", 4),  # after an idle day
    ("b", "2024-03-02T08:00:00.100Z", 1),
    ("b", "2024-03-02T08:20:00.900Z", 1),  # 1200.8 s, but 1200 whole seconds
    ("b", "2024-03-02T12:00:00Z", 2),
    ("b", "2024-03-05T08:00:00Z", 3),
    ("b", "2024-03-05T12:00:00+00:00", 4),
    ("c", "2024-02-01 00:00:00", 1),  # not a winner
]
DIRTY = [(None, "2024-03-01T10:00:00Z"), ("a", None), ("a", "junk"), ("a", "2024-02-30T10:00:00Z")]


def _plays(spark, rows):
    full = [(u, t, "ar", "artist", "tr", "track") for u, t in rows]
    return spark.createDataFrame(full, ", ".join(f"{f} string" for f in PLAY_FIELDS))


def _epoch(text: str) -> int:
    """Whole epoch seconds of an ISO-8601 text (no zone means UTC)."""
    moment = dt.datetime.fromisoformat(text.replace(" ", "T").replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return int(moment.timestamp())


@pytest.fixture
def plays(spark):
    return _plays(spark, [(u, t) for u, t, _ in EDGE_PLAYS] + DIRTY)


@pytest.mark.parametrize("bucket", [60, 3600, 86400])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("split_hot", [False, True])
def test_session_ids(spark, plays, bucket, zone, split_hot):
    spark.conf.set("spark.sql.session.timeZone", zone)
    # With split_hot, user "a" is treated as a hot key and gets one-minute buckets.
    hot = spark.createDataFrame([("a",)], "user_id string") if split_hot else None
    try:
        got = SS.assign_session_ids(valid_plays(plays), "user_id", "sec", bucket_seconds=bucket, hot=hot)
        rows = sorted((r.user_id, r.sec, r.session_id) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == len(EDGE_PLAYS)
    assert rows == sorted((u, _epoch(t), s) for u, t, s in EDGE_PLAYS)


def test_daily_counts_and_ties(spark, plays):
    frags = play_fragments(plays)
    daily = {(r.user_id, r.date.day): r.number_of_sessions for r in SS.daily_session_counts(frags, "user_id").collect()}
    assert daily[("a", 1)] == 3 and daily[("a", 2)] == 1 and daily[("a", 4)] == 1
    assert daily[("b", 2)] == 2 and daily[("b", 5)] == 2
    dense = T.top_daily_series(frags, "user_id")
    rows = sorted((r.user_id, r.date.day, r.number_of_sessions) for r in dense.collect())
    assert rows == [
        ("a", 1, 3), ("a", 2, 1), ("a", 3, 0), ("a", 4, 1), ("a", 5, 0),
        ("b", 1, 0), ("b", 2, 2), ("b", 3, 0), ("b", 4, 0), ("b", 5, 2),
    ]
    report = T.export_validation(dense).collect()[0]
    assert (report.duplicate_dates, report.row_count, report.expected_days, report.missing_days, report.passed) == (
        5, 10, 5, 0, False
    )


def test_rank_keeps_ties(spark):
    totals = spark.createDataFrame([("u1", 5), ("u2", 5), ("u3", 4), ("u4", 3), ("u5", 3)], "user_id string, total_sessions long")
    got = {r.user_id: r.rank for r in SS.top_by_rank(totals, "total_sessions", 3).collect()}
    assert got == {"u1": 1, "u2": 1, "u3": 3}
    assert {r.user_id for r in SS.top_by_rank(totals, "total_sessions", 4).collect()} == {"u1", "u2", "u3", "u4", "u5"}


def test_gap_limits_match_sessionization(spark, plays):
    clean = valid_plays(plays)
    totals = {r.gap_seconds: r.total_sessions for r in SS.session_counts_for_gaps(clean, "user_id", [1200, 1201, 60]).collect()}
    assert totals[1200] == 4 + 4 + 1
    for gap in (1201, 60):
        frags = SS.session_fragments(clean, "user_id", "sec", gap_seconds=gap)
        assert totals[gap] == SS.session_totals(frags, "user_id").agg(F.sum("total_sessions")).collect()[0][0]


def test_hot_keys_are_bounded(spark):
    rows = [("hot",)] * 500 + [(f"u{i}",) for i in range(500)] + [(None,)] * 10
    keys = spark.createDataFrame(rows, "user_id string")
    assert {r.user_id for r in SS.hot_keys(keys, "user_id", 0.01).collect()} == {"hot"}
    assert SS.hot_keys(keys, "user_id", 0.001).count() == 501


def test_empty_input_gives_typed_empty_results(spark):
    empty = _plays(spark, []).where(F.lit(False))
    frags = play_fragments(empty)
    assert SS.daily_session_counts(frags, "user_id").count() == 0
    dense = S.densify(SS.daily_session_counts(frags, "user_id").select("user_id", "date", "number_of_sessions"), "user_id", bounds="global")
    assert dense.count() == 0 and dense.schema["date"].dataType.simpleString() == "date"
    assert SS.session_counts_for_gaps(valid_plays(empty), "user_id", [1200]).collect()[0].total_sessions == 0


def test_exported_series_round_trip(spark, tmp_path):
    from sessioncast.sources.exports import read_series_tsv, write_series_tsv

    rows = [(dt.date(2024, 3, d), d * 2) for d in range(1, 11)]
    series = spark.createDataFrame(rows, "date date, number_of_sessions long")
    path = str(tmp_path / "processed_data")
    write_series_tsv(series, path)
    write_series_tsv(series, path)  # a rerun replaces the earlier output
    back = read_series_tsv(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == rows
    header = next(p for p in (tmp_path / "processed_data").iterdir() if p.name.startswith("part-")).read_text().splitlines()[0]
    assert header == "date\tnumber_of_sessions"


def test_event_times_as_wall_time_or_instant(spark):
    from sessioncast.sources.plays import events_as_plays

    wall = spark.createDataFrame([(1, dt.datetime(2024, 1, 2, 3, 4, 5))], "user_id long, ts timestamp_ntz")
    instant = wall.select("user_id", F.to_utc_timestamp(F.col("ts").cast("string"), "UTC").alias("ts"))
    a = events_as_plays(wall).collect()[0]
    b = events_as_plays(instant).collect()[0]
    assert a.sec == b.sec == 1704164645 and a.date == b.date == dt.date(2024, 1, 2)
