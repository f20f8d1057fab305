"""Stored-series jobs against check SQL, plus properties of gap filling."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessioncast.operators import series as S
from sessioncast.plans import stored_series as P
from sessioncast.plans import stored_series_sql as Q
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.densify_series, Q.DENSIFY_SERIES_SQL),
    (P.series_continuity_report, Q.SERIES_CONTINUITY_REPORT_SQL),
    (P.duplicate_series_dates, Q.DUPLICATE_SERIES_DATES_SQL),
    (P.series_summary_stats, Q.SERIES_SUMMARY_STATS_SQL),
    (P.series_yearly_means, Q.SERIES_YEARLY_MEANS_SQL),
    (P.forecast_calendar, Q.FORECAST_CALENDAR_SQL),
    (P.backtest_split, Q.BACKTEST_SPLIT_SQL),
    (P.weekday_profile, Q.WEEKDAY_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def _day(n: int) -> dt.date:
    return dt.date(2024, 3, 1) + dt.timedelta(days=n - 1)


def test_continuity_cases(spark):
    # Each series is one documented case: clean, gap, a duplicate hiding a gap,
    # tied users without their key, and a date repeated three times.
    cases = {
        "clean": [1, 2, 3],
        "gap": [1, 3],
        "hidden": [1, 1, 3],
        "tied": [1, 1, 2, 2],
        "triple": [1, 1, 1],
    }
    rows = [(k, _day(d), 1) for k, days in cases.items() for d in days]
    df = spark.createDataFrame(rows, "series_id string, date date, number_of_sessions long")
    got = {r["series_id"]: r for r in S.continuity_report(df, "series_id", "date").collect()}
    expect = {
        "clean": (0, 3, 3, 0, 0, True),
        "gap": (0, 2, 3, 1, 1, False),
        "hidden": (1, 3, 3, 0, 1, False),
        "tied": (2, 4, 2, -2, 0, False),
        "triple": (1, 3, 1, -2, 0, False),
    }
    for key, (dup, rows_, exp_days, short, missing, passed) in expect.items():
        r = got[key]
        assert (r.duplicate_dates, r.row_count, r.expected_days, r.shortfall, r.missing_days, r.passed) == (
            dup, rows_, exp_days, short, missing, passed
        )


def test_densify_is_idempotent_and_keeps_sums(spark):
    dense = P.dense_history(spark.read.parquet(data_dir("odd") + "/session_series.parquet"))
    again = S.densify(dense, "series_id", "date", "number_of_sessions")
    assert dense.exceptAll(again).count() == 0 and again.exceptAll(dense).count() == 0
    collapsed = S.collapse_history(spark.read.parquet(data_dir("odd") + "/session_series.parquet"))
    a = collapsed.groupBy("series_id").agg(F.sum("number_of_sessions").alias("s"))
    b = dense.groupBy("series_id").agg(F.sum("number_of_sessions").alias("s"))
    assert a.exceptAll(b).count() == 0
