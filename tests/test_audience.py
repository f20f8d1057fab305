"""Charts, retention, peak load and forecast accuracy against SQL and hand-computed rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sessioncast.operators import audience as A
from sessioncast.plans import audience as P
from sessioncast.plans import audience_sql as Q
from sessioncast.plans import forecast_accuracy, forecast_accuracy_sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.weekly_artist_charts, Q.WEEKLY_ARTIST_CHARTS_SQL),
    (P.weekly_listener_retention, Q.WEEKLY_LISTENER_RETENTION_SQL),
    (P.peak_concurrent_listeners, Q.PEAK_CONCURRENT_LISTENERS_SQL),
    (forecast_accuracy.forecast_accuracy_on_actuals, forecast_accuracy_sql.FORECAST_ACCURACY_ON_ACTUALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def seconds(text: str) -> int:
    return int(dt.datetime.fromisoformat(text + "+00:00").timestamp())


def test_charts_keep_ties_at_the_last_rank(spark):
    """Made-up plays: artist 0 has twelve listeners, artists 1 to 9 have 3, artists 10 and 11 have 2 each."""
    sizes = [12, *[3] * 8, 2, 2, 2, 1]
    rows = [(f"u{u}", seconds("2024-05-05T23:59:59"), f"a{i}", None) for i, n in enumerate(sizes) for u in range(n)] * 2
    rows += [("u1", seconds("2024-05-06T00:00:00"), None, " Some Band "), ("u2", seconds("2024-05-06T00:00:00"), None, "some band"), ("u3", seconds("2024-05-06T00:00:00"), None, "  ")]
    found = A.weekly_charts(spark.createDataFrame(rows, "user_id string, sec long, artist_id string, artist_name string")).collect()
    first, second = ([r for r in found if r.week == dt.date(2024, 4, 29) + dt.timedelta(days=d)] for d in (0, 7))
    assert sorted(r["rank"] for r in first) == [1, *[2] * 8, *[10] * 3]
    assert [(r.artist, r.listeners, r["rank"], r.artist_name.strip().lower()) for r in second] == [("some band", 2, 1, "some band")]


def test_retention_over_more_than_64_weeks(spark):
    """One listener returns after one and after 100 weeks, another never does; a third starts a week later."""
    start = seconds("2020-01-06T00:00:00")
    week = 7 * 86400
    rows = [("a", start), ("a", start + week), ("a", start + 100 * week), ("a", start + 100 * week), ("b", start + week - 1), ("c", start + week)]
    found = {(r.cohort_week, r.weeks_later): (r.cohort_size, r.active_listeners, r.retention) for r in A.weekly_retention(spark.createDataFrame(rows, "user_id string, sec long")).collect()}
    first, second = dt.date(2020, 1, 6), dt.date(2020, 1, 13)
    assert found == {(first, 0): (2, 2, 1.0), (first, 1): (2, 1, 0.5), (first, 100): (2, 1, 0.5), (second, 0): (1, 1, 1.0)}


def test_peak_load_counts_both_ends_and_midnight(spark):
    """Sessions that touch at one instant overlap; one that runs past midnight is open from 00:00:00."""
    times = [("2024-05-01 10:00:00", "2024-05-01 10:30:00.5"), ("2024-05-01 10:30:00.5", "2024-05-01 11:00:00"), ("2024-05-01 10:30:00.6", "2024-05-01 10:30:00.6"), ("2024-05-01 23:50:00", "2024-05-02 00:10:00")]
    sessions = spark.createDataFrame(times, "a string, b string").selectExpr("cast(a as timestamp) session_start", "cast(b as timestamp) session_end")
    found = {r.date: (r.peak_listeners, r.peak_at) for r in A.peak_load(sessions).collect()}
    assert {day: n for day, (n, _) in found.items()} == {dt.date(2024, 5, 1): 2, dt.date(2024, 5, 2): 1}
    at = {str(r[0]): r[1] for r in A.peak_load(sessions).selectExpr("date", "cast(peak_at as string)").collect()}
    assert at == {"2024-05-01": "2024-05-01 10:30:00.5", "2024-05-02": "2024-05-02 00:00:00"}
