"""Log-line, play-quality, snapshot, raw-forecast and order jobs against check SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessioncast.plans import misc_sql as MQ
from tests.conftest import assert_same_rows, data_dir, duck
from sessioncast.sources.series_table import upsert_daily_counts


def test_forecast_report_matches_sql(spark):
    from sessioncast.plans import reporting

    tables = data_dir("odd")
    assert_same_rows(reporting.forecast_report(spark, tables), duck(tables), MQ.FORECAST_REPORT_SQL)


def test_report_rounding(spark):
    from sessioncast.operators.report import quantile_report

    df = spark.createDataFrame(
        [("s", None, 3.2, 4.0, 7.01), ("s", None, -1.3, -0.3, 0.4)], "item_id string, timestamp date, q30 double, q50 double, q90 double"
    )
    rows = [tuple(r)[2:] for r in quantile_report(df).collect()]
    assert rows == [(4.0, 4.0, 8.0), (-1.0, 0.0, 1.0)]


def test_pipeline_end_to_end(spark):
    from sessioncast.plans import reporting

    rows = reporting.pipeline_end_to_end(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 90 * len({r.item_id for r in rows})
    assert all(r.p_30 <= r["forecast(p_50)"] <= r.p_90 for r in rows)


def test_upsert_is_idempotent(spark):
    from sessioncast.operators import series as S
    from sessioncast.operators import sessions as SS
    from sessioncast.plans.play_sessions import play_fragments

    tables = data_dir("odd")
    history = S.collapse_history(spark.read.parquet(tables + "/session_series.parquet"))
    fresh = SS.daily_session_counts(play_fragments(spark.read.parquet(tables + "/plays.parquet")), "user_id").select(
        F.col("user_id").alias("series_id"), "date", "number_of_sessions"
    )
    once = upsert_daily_counts(history, fresh, "series_id", "number_of_sessions").cache()
    twice = upsert_daily_counts(once, fresh, "series_id", "number_of_sessions")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    kept = history.join(fresh.select("series_id", "date"), ["series_id", "date"], "left_anti")
    assert kept.exceptAll(once).count() == 0
