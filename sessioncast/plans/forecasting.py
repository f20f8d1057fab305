"""Forecasting jobs over the stored daily session series.

Each series is collapsed and gap-filled as in ``stored_series``; holdouts are the
last 90 days (three successive 90-day windows for rolling origins). The simple
candidates are the closed-form models of ``sessioncast.operators.forecast``. Model
selection also tries an automatic ARIMA per series and one autoregressive model
shared by all series; all of them are stored in one table.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessioncast.operators import auto_arima as A
from sessioncast.operators import count_model as C
from sessioncast.operators import forecast as M
from sessioncast.operators import global_ar as G
from sessioncast.operators.recursive import RECURSIVE
from sessioncast.plans.stored_series import KEY, VALUE, dense_history
from sessioncast.sources.models import load_models, save_models
from sessioncast.sources.tables import checkpointed, job_dir, read_table

HORIZON = 90


def indexed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free stored series, indexed for the forecasting operators."""
    dense = dense_history(read_table(spark, tables_dir, "session_series"), keep_span=True)
    return M.indexed_series(dense, KEY, "date", VALUE)


def ar1_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares AR(1) fit of every whole series: slope, intercept, long-run mean, spread."""
    stats = M.ar1_from_stats(M.training_stats(indexed_history(spark, tables_dir), [0], HORIZON))
    return stats.select(
        "item_id", F.col("n_obs").cast("long"), "phi", "intercept", "mu", F.col("ar_sigma").alias("sigma"), "stationary"
    )


def _backtest(spark: SparkSession, tables_dir: str, windows=(1,)) -> DataFrame:
    return M.backtest_forecasts(indexed_history(spark, tables_dir), list(windows), HORIZON)


def backtest_rmse_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of every candidate on every series longer than 90 days."""
    return M.rmse_scores(_backtest(spark, tables_dir)).select("item_id", "model", "rmse")


def best_model_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lowest-RMSE candidate of each scored series."""
    return M.best_models(M.rmse_scores(_backtest(spark, tables_dir)))


def rolling_origin_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE per candidate on three successive 90-day holdouts, each trained on earlier days only."""
    scores = M.rmse_scores(_backtest(spark, tables_dir, (1, 2, 3)))
    return scores.select("item_id", "model", F.col("window").cast("int"), "rmse")


def quantile_coverage_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of holdout values at or below each forecast quantile, per candidate and level."""
    fc = _backtest(spark, tables_dir)
    levels = F.array(*[F.struct(F.lit(l).alias("level"), F.lit(M.Z_SCORES[l]).alias("z")) for l in M.LEVELS])
    per_level = fc.select("model", "y", "mean", "se", F.explode(levels).alias("l"))
    hit = F.col("y") <= F.col("mean") + F.col("l.z") * F.col("se")
    return per_level.groupBy("model", F.col("l.level").alias("level")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(hit.cast("double")).alias("coverage")
    )


def quantile_loss_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average pinball loss over the 90 holdout days and nine levels, per series and candidate."""
    fc = _backtest(spark, tables_dir)
    losses = []
    for level in M.LEVELS:
        q = F.col("mean") + F.lit(M.Z_SCORES[level]) * F.col("se")
        losses.append(F.when(F.col("y") >= q, level * (F.col("y") - q)).otherwise((1 - level) * (q - F.col("y"))))
    per_day = fc.select("item_id", "model", (sum(losses[1:], losses[0]) / len(losses)).alias("l"))
    return per_day.groupBy("item_id", "model").agg(F.avg("l").alias("loss"))


def forecast_skill_vs_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner's RMSE against the naive forecast's RMSE on the same holdout."""
    scores = M.rmse_scores(_backtest(spark, tables_dir))
    best = M.best_models(scores)
    naive = scores.where(F.col("model") == "naive").select("item_id", F.col("rmse").alias("naive_rmse"))
    return best.join(naive, "item_id", "left").select(
        "item_id",
        "model",
        F.col("rmse").alias("best_rmse"),
        "naive_rmse",
        F.when(F.col("naive_rmse") != 0, 1 - F.col("rmse") / F.col("naive_rmse")).alias("skill"),
    )


STORED = ("item_id", "model", "n_obs", "trained_through", "params", "sigma")


def recursive_models(series: DataFrame, window: int) -> DataFrame:
    """The automatic ARIMA and the shared model of every series, trained on the days before ``window``."""
    training = series.where(F.col("idx") < F.col("n") - window * HORIZON)
    rows = G.training_rows(series, [window], HORIZON)
    arima = A.fit_arima(training).select(*STORED)
    if rows.isEmpty():
        return arima
    return arima.union(G.model_rows(series, *G.fit(rows), HORIZON, window).select(*STORED))


def holdout_forecasts(series: DataFrame) -> DataFrame:
    """``item_id, model, date, y, mean`` of all seven candidates on the last 90 days, trained on the days before."""
    closed = M.backtest_forecasts(series, [1], HORIZON).select("item_id", "model", "date", "y", "mean")
    ahead = M.forecast_from_models(checkpointed(recursive_models(series, 1)), HORIZON).withColumnRenamed("timestamp", "date")
    return closed.unionByName(ahead.join(series.select("item_id", "date", "y"), ["item_id", "date"]).select(*closed.columns))


def train_winners(series: DataFrame) -> DataFrame:
    """Backtest, keep each series' best candidate and refit it on the whole series.

    Series of at most 90 days have no holdout; they keep the mean model
    (fitted on everything they have) and a null ``rmse``.
    """
    series = checkpointed(series)  # daily rows, read by every candidate
    scores = M.rmse_scores(holdout_forecasts(series).withColumn("window", F.lit(1)))
    best = checkpointed(M.best_models(scores))
    recursive = best.where(F.col("model").isin(*RECURSIVE)).select("item_id")
    refit = M.fit_candidates(M.training_stats(series, [0], HORIZON)).select(*STORED)
    if not recursive.isEmpty():
        shared = G.fit(G.training_rows(series, [0], HORIZON))  # learned from all series
        chosen = series.join(recursive, "item_id", "left_semi")
        refit = refit.union(A.fit_arima(chosen).select(*STORED)).union(G.model_rows(chosen, *shared, HORIZON).select(*STORED))
    winners = refit.join(best, ["item_id", "model"])
    fallback = refit.where(F.col("model") == "mean").join(best, "item_id", "left_anti").withColumn("rmse", F.lit(None).cast("double"))
    return winners.unionByName(fallback).select("item_id", "model", "rmse", *STORED[2:])


def train_best_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, select and store the best model per series; returns the stored model table."""
    path = posixpath.join(job_dir(spark, "train_best_forecast_model"), "models")
    save_models(train_winners(indexed_history(spark, tables_dir)), path)
    return load_models(spark, path)


def compare_forecast_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All seven candidates by their error on the same holdouts; the best one is stored for every series."""
    path = posixpath.join(job_dir(spark, "compare_forecast_models"), "models")
    return rank_candidates(indexed_history(spark, tables_dir), path)


def rank_candidates(series: DataFrame, path: str) -> DataFrame:
    """``model, series, rmse, rank`` over all holdout days together.

    The naive forecast stands in where a candidate is undefined for a series. The candidate ranked first,
    refitted on whole series, is written to the model table at ``path``.
    """
    series = checkpointed(series)
    names = [*M.CANDIDATES, *RECURSIVE]
    wide = holdout_forecasts(series).groupBy("item_id", "date", "y").pivot("model", names).agg(F.first("mean"))
    errors = [F.sqrt(F.avg(F.pow(F.col("y") - F.coalesce(name, "naive"), 2))).alias(name) for name in names]
    scored = wide.agg(F.count_distinct("item_id").alias("series"), *errors).where("series > 0")
    rows = scored.select("series", F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("rmse")) for name in names])).alias("m"))
    place = F.rank().over(Window.orderBy("m.rmse"))  # seven rows
    ranked = checkpointed(rows.select("m.model", "series", "m.rmse", place.alias("rank")))
    best = ranked.orderBy("rank", F.col("model").isin(*RECURSIVE), "model").first()
    if best:
        fitted = M.fit_candidates(M.training_stats(series, [0], HORIZON)).select(*STORED)
        if best["model"] in RECURSIVE:
            fitted = fitted.union(recursive_models(series, 0))
        wanted = fitted.where(F.col("model").isin(best["model"], "naive"))
        per_series = Window.partitionBy("item_id").orderBy(F.col("model") == F.lit("naive"))
        chosen = wanted.withColumn("place", F.row_number().over(per_series)).where("place = 1")
        save_models(chosen.withColumn("rmse", F.lit(best["rmse"])), path)
    return ranked


def forecast_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sessions as whole counts: the 90 days to come, and the last 90 days forecast from those before."""
    series = checkpointed(indexed_history(spark, tables_dir))
    parts = {"future": C.forecast_counts(series, HORIZON), "holdout": C.forecast_counts(series.where(F.col("n") > HORIZON), HORIZON, window=1)}
    future, holdout = (forecast.select("item_id", "timestamp", F.lit(part).alias("part"), *forecast.columns[2:]) for part, forecast in parts.items())
    return future.union(holdout)


def _candidate_forecast(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    models = M.fit_candidates(M.training_stats(indexed_history(spark, tables_dir), [0], HORIZON))
    return M.closed_forecasts(models.where(F.col("model") == model), HORIZON).drop("model")


def forecast_mean_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day forecast of every series by its mean."""
    return _candidate_forecast(spark, tables_dir, "mean")


def forecast_naive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day forecast of every series by its last value."""
    return _candidate_forecast(spark, tables_dir, "naive")


def forecast_seasonal_naive_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day forecast of every series by its last week; series of less than a week have none."""
    return _candidate_forecast(spark, tables_dir, "seasonal_naive")


def forecast_drift_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day forecast of every series by the line through its first and last value; single days have none."""
    return _candidate_forecast(spark, tables_dir, "drift")


def forecast_ar1_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day forecast of every series by a first-order autoregression, where that is stationary."""
    return _candidate_forecast(spark, tables_dir, "ar1")


def save_and_reload_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the winners, load them back and forecast 90 days with quantiles, without retraining."""
    path = posixpath.join(job_dir(spark, "save_and_reload_models"), "models")
    save_models(train_winners(indexed_history(spark, tables_dir)), path)
    return M.forecast_from_models(load_models(spark, path), HORIZON)


def ensemble_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day forecast of the best weighted blend of the candidates per series.

    Blend weights (multiples of 1/4) are chosen by RMSE on the 90-day holdout;
    the candidates are then refit on the whole series and their forecasts,
    means and quantiles alike, averaged with those weights.
    """
    return every_series_blend(indexed_history(spark, tables_dir))


def every_series_blend(series: DataFrame) -> DataFrame:
    """The best blend's forecast per series; series without a holdout get the mean model."""
    blends = M.best_blends(M.blend_scores(M.backtest_forecasts(series, [1], HORIZON)))
    refit = M.fit_candidates(M.training_stats(series, [0], HORIZON))
    return M.blend_forecasts(M.forecast_from_models(refit, HORIZON), blends)


def _global_ar(series: DataFrame, window: int) -> DataFrame:
    """Fit the shared model on each series' training part for ``window`` and forecast after it.

    Quantiles come from the errors on the last days of that same part.
    """
    phi, gamma = G.fit(G.training_rows(series, [window], HORIZON))
    errors = G.step_errors(series, phi, gamma, HORIZON, window=window)
    return checkpointed(G.forecast(series, phi, gamma, errors, HORIZON, window=window))


def global_ar_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day quantile forecast of every series from one autoregressive model fitted on all of them.

    Series of less than seven days, too short for its lags, get the mean model.
    """
    return every_series_global_ar(indexed_history(spark, tables_dir))


def every_series_global_ar(series: DataFrame) -> DataFrame:
    """The shared model's forecast, with the mean model's for series shorter than its lags."""
    shared = _global_ar(series, 0)
    short = M.fit_candidates(M.training_stats(series.where(F.col("n") < G.LAGS), [0], HORIZON)).where(F.col("model") == "mean")
    return shared.unionByName(M.forecast_from_models(short, HORIZON).select(shared.columns))


def global_ar_backtest_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout RMSE of the shared autoregressive model on each series longer than 90 days."""
    series = indexed_history(spark, tables_dir)
    fc = _global_ar(series, 1)
    actual = series.select("item_id", F.col("date").alias("timestamp"), "y")
    err = F.col("y") - F.col("mean")
    return (
        fc.join(actual, ["item_id", "timestamp"], "inner")
        .groupBy("item_id")
        .agg(F.sqrt(F.avg(err * err)).alias("rmse"))
        .select("item_id", F.lit("global_ar").alias("model"), "rmse")
    )


def auto_arima_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """90-day quantile forecast of every series from its own automatically chosen ARIMA, with a weekly season where it has one."""
    return A.auto_arima_forecast(indexed_history(spark, tables_dir), HORIZON)
