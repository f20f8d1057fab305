"""The forecast report and the whole pipeline from play log to report."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import forecast as M
from sessioncast.operators import series as S
from sessioncast.operators.report import quantile_report
from sessioncast.plans.forecasting import HORIZON, train_winners
from sessioncast.plans.play_sessions import KEY, play_fragments
from sessioncast.plans.top_user import top_daily_series
from sessioncast.sources.models import load_models, save_models
from sessioncast.sources.tables import job_dir, read_table


def write_report(report: DataFrame, path: str) -> None:
    """Write the report as comma-separated text with a header, replacing earlier output."""
    report.orderBy(*report.columns[:2]).write.mode("overwrite").options(
        header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw forecasts reduced to the 0.3, 0.5 and 0.9 quantiles, rounded up, written as CSV."""
    report = quantile_report(read_table(spark, tables_dir, "raw_forecasts"))
    write_report(report, posixpath.join(job_dir(spark, "forecast_report"), "postprocessed_forecast_output.csv"))
    return report


def pipeline_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play log to report: top listener(s) daily series, backtested model choice, stored
    models, a 90-day quantile forecast and the rounded report."""
    series = top_daily_series(play_fragments(read_table(spark, tables_dir, "plays")), KEY)
    spans = S.densify(series, KEY, "date", "number_of_sessions", bounds="per_key", keep_span=True)
    history = M.indexed_series(spans, KEY, "date", "number_of_sessions")
    path = posixpath.join(job_dir(spark, "pipeline_end_to_end"), "models")
    save_models(train_winners(history), path)
    forecast = M.forecast_from_models(load_models(spark, path), HORIZON)
    report = quantile_report(forecast.select("item_id", "timestamp", "q30", "q50", "q90"))
    write_report(report, posixpath.join(job_dir(spark, "pipeline_end_to_end"), "forecast_report"))
    return report.select(F.col("item_id"), "timestamp", "p_30", "forecast(p_50)", "p_90")
