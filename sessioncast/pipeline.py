"""The whole job as a user runs it: raw log files in, validated series and a forecast report out.

Each step is also usable alone:

* ``ingest_log_files`` - headerless tab-separated log files (six text fields)
  to a Parquet play table;
* ``profile`` / ``preview`` - row and column counts, a few rows in a stable order;
* ``top_listener_series`` - the most active listener(s)' gap-free daily session
  counts (ties kept, one shared calendar);
* ``validate_series`` - duplicate dates and continuity, reported, never raised;
* ``train`` / ``forecast_report`` - backtested model choice stored as a model
  table, then a 90-day forecast reduced to the rounded 0.3 / 0.5 / 0.9 quantiles.

* ``train_from_exports`` / ``forecast_from_exports`` - the same for a folder of exported series
  files, of which only the newest counts. Forecasting takes the stored model through the days that have
  been exported since and fits nothing again.

``run_pipeline`` chains them and writes every output under one folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessioncast.operators import forecast as M
from sessioncast.operators import series as S
from sessioncast.operators.recursive import update_models
from sessioncast.operators.report import quantile_report
from sessioncast.plans.forecasting import HORIZON, train_winners
from sessioncast.plans.play_log import profile
from sessioncast.plans.play_sessions import KEY, play_fragments
from sessioncast.plans.reporting import write_report
from sessioncast.plans.top_user import export_validation, top_daily_series
from sessioncast.sources.exports import read_newest_series, write_series_tsv
from sessioncast.sources.forecast_csv import read_raw_forecasts, write_raw_forecasts
from sessioncast.sources.models import load_models, save_models
from sessioncast.sources.play_lines import read_play_log_files, write_plays


def ingest_log_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Read headerless TSV log files with the declared schema, store them as Parquet, return the table."""
    write_plays(read_play_log_files(spark, src), dst)
    return spark.read.parquet(dst)


def preview(df: DataFrame, n: int = 10, order: tuple[str, ...] = ()) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_listener_series(plays: DataFrame) -> DataFrame:
    """Gap-free daily session counts of the listener(s) with the most sessions."""
    return top_daily_series(play_fragments(plays), KEY)


def validate_series(series: DataFrame) -> DataFrame:
    """Duplicate-date and continuity verdict of an exported series (dates only)."""
    return export_validation(series)


def train(series: DataFrame, model_path: str) -> DataFrame:
    """Backtest the candidates per listener, store the refit winners, return the model table."""
    spans = S.densify(series, KEY, "date", "number_of_sessions", bounds="per_key", keep_span=True)
    save_models(train_winners(M.indexed_series(spans, KEY, "date", "number_of_sessions")), model_path)
    return load_models(series.sparkSession, model_path)


def exported_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newest exported series as ``series_1``, each date once, without rows that have no date."""
    rows = read_newest_series(spark, folder).where("date is not null")
    return rows.groupBy(F.lit("series_1").alias(KEY), "date").agg(F.coalesce(F.sum("number_of_sessions"), F.lit(0)).alias("number_of_sessions"))


def train_from_exports(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """Select and store a model for the newest series file in ``folder``; returns the model table."""
    return train(exported_series(spark, folder), model_path)


def forecast_from_exports(spark: SparkSession, folder: str, model_path: str) -> DataFrame:
    """90-day forecast from the stored model, starting after the last day of the newest series file."""
    history = exported_series(spark, folder).select(F.col(KEY).alias("item_id"), "date", F.col("number_of_sessions").alias("y"))
    return M.forecast_from_models(update_models(load_models(spark, model_path), history), HORIZON)


def forecast_report(forecast: DataFrame) -> DataFrame:
    """The rounded 0.3 / 0.5 / 0.9 quantiles of a raw forecast."""
    return quantile_report(forecast.select("item_id", "timestamp", "q30", "q50", "q90"))


def run_pipeline(spark: SparkSession, src: str, out: str) -> DataFrame:
    """Log files at ``src`` to outputs under ``out``; returns the forecast report.

    Writes ``plays`` (Parquet), ``processed_data`` (the series as TSV with a
    header), ``models`` (model table), ``forecast_output.csv`` (all quantiles) and
    ``postprocessed_forecast_output.csv``.
    The validation verdict is printed and the run continues whatever it says.
    """
    plays = ingest_log_files(spark, src, posixpath.join(out, "plays"))
    profile(plays).show()
    series = top_listener_series(plays)
    validate_series(series).show(truncate=False)
    write_series_tsv(series.select("date", "number_of_sessions"), posixpath.join(out, "processed_data"))
    models = train(series, posixpath.join(out, "models"))
    raw = posixpath.join(out, "forecast_output.csv")
    write_raw_forecasts(M.forecast_from_models(models, HORIZON).drop("model"), raw)
    report = forecast_report(read_raw_forecasts(spark, raw))
    write_report(report, posixpath.join(out, "postprocessed_forecast_output.csv"))
    return report
