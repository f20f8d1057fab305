"""Closed-form forecasting models, backtests and model selection for many daily series.

Every series is handled at once by grouped aggregates; no series is collected
to the driver and no per-series Python runs for these candidates (all special cases of
ARIMA) and their h-step means and standard errors, for a training part
``y_1..y_T``:

=============== ================================== ============================================
model           mean at step h                     standard error at step h
=============== ================================== ============================================
mean            avg(y)                             s * sqrt(1 + 1/T), s = population std of y
naive           y_T                                s * sqrt(h), s = rms of first differences
seasonal_naive  y at the same weekday in last week s * sqrt(floor((h-1)/7) + 1), weekly diffs
drift           y_T + h * (y_T - y_1) / (T - 1)    s * sqrt(h * (1 + h/(T-1))), s = std of diffs
ar1             c + phi * y_(t-1), iterated        sigma * sqrt(sum_{j<h} phi^(2j))
=============== ================================== ============================================

A candidate is undefined (skipped) when its training part is too short:
seasonal_naive needs 7 days, drift 2, ar1 at least 3 days with y_1..y_(T-1)
not all equal and |phi| < 1. Quantile ``l`` is ``mean + z(l) * se`` with the standard
normal quantile ``z``.

Backtest origins are expressed as *windows*: window ``w`` trains on all days
before the last ``horizon * w`` days and scores the ``horizon`` days after
that; window 0 trains on the whole series (the refit used for forecasting).
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessioncast.operators.recursive import RECURSIVE, forecast_recursive

CANDIDATES = ("ar1", "drift", "mean", "naive", "seasonal_naive")
LEVELS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
# Standard normal quantiles of the levels above.
Z_SCORES = {level: NormalDist().inv_cdf(level) for level in LEVELS}
SEASON = 7
UNIT_ROOT_MARGIN = 1e-9  # an ar1 fit this close to |phi| = 1 has no long-run mean

MODEL_COLUMNS = ("item_id", "window", "model", "n_obs", "trained_through", "params", "sigma")


def level_column(level: float) -> str:
    """Column name of a quantile level: 0.1 -> ``q10``."""
    return f"q{int(round(level * 100))}"


def indexed_series(dense: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Dense series with ``item_id, date, y, idx, n, lag1, lag7``.

    ``dense`` must be gap-free and carry ``first_date``/``last_date``. The lags
    use one window per series, whose length is bounded by its calendar span.
    """
    ordered = Window.partitionBy(key).orderBy(date)
    y = F.col(value).cast("double")
    return dense.select(
        F.col(key).alias("item_id"),
        F.col(date).alias("date"),
        y.alias("y"),
        F.datediff(date, "first_date").alias("idx"),
        (F.datediff("last_date", "first_date") + 1).alias("n"),
        F.lag(y, 1).over(ordered).alias("lag1"),
        F.lag(y, SEASON).over(ordered).alias("lag7"),
    )


def _cut(window: Column, horizon: int) -> Column:
    return F.col("n") - window * F.lit(horizon)


def training_stats(series: DataFrame, windows: Sequence[int], horizon: int) -> DataFrame:
    """Sufficient statistics of each series' training part, per window.

    Each row is sent to every window whose training part contains it (at most
    ``len(windows)`` copies), then one grouped aggregate computes everything
    the candidates need. Windows without a training day are absent.
    """
    wins = F.array(*[F.lit(int(w)) for w in windows])
    rows = (
        series.select("*", F.explode(wins).alias("window"))
        .where(F.col("idx") < _cut(F.col("window"), horizon))
        .withColumn("cut", _cut(F.col("window"), horizon))
    )
    last_week = [F.max(F.when(F.col("idx") == F.col("cut") - SEASON + k, F.col("y"))) for k in range(SEASON)]
    d1 = F.col("y") - F.col("lag1")
    d7 = F.col("y") - F.col("lag7")
    return rows.groupBy("item_id", "window").agg(
        F.max("cut").alias("n_obs"),
        F.max("date").alias("trained_through"),
        F.avg("y").alias("y_mean"),
        F.stddev_pop("y").alias("y_sd"),
        F.max_by("y", "idx").alias("y_last"),
        F.min_by("y", "idx").alias("y_first"),
        F.array(*last_week).alias("last_week"),
        F.sqrt(F.avg(d1 * d1)).alias("naive_sd"),
        F.sqrt(F.avg(d7 * d7)).alias("season_sd"),
        F.sqrt(F.var_pop(d1)).alias("drift_sd"),
        F.regr_slope("y", "lag1").alias("ar_phi"),
        F.regr_intercept("y", "lag1").alias("ar_c"),
        F.regr_sxx("y", "lag1").alias("ar_sxx"),
        F.regr_syy("y", "lag1").alias("ar_syy"),
        F.regr_sxy("y", "lag1").alias("ar_sxy"),
    )


def ar1_from_stats(stats: DataFrame) -> DataFrame:
    """AR(1) least-squares parameters from training statistics.

    ``phi``/``intercept``/``sigma`` are null when T < 3 or the lagged values are
    all equal; ``mu`` is also null when phi = 1; ``sigma`` is the root mean
    squared residual over the T - 1 pairs.
    """
    ok = (F.col("n_obs") >= 3) & (F.col("ar_sxx") > 0)
    ssr = F.greatest(F.col("ar_syy") - F.col("ar_sxy") * F.col("ar_sxy") / F.col("ar_sxx"), F.lit(0.0))
    phi = F.when(ok, F.col("ar_phi"))
    c = F.when(ok, F.col("ar_c"))
    return stats.select(
        "*",
        phi.alias("phi"),
        c.alias("intercept"),
        F.when(ok & (F.col("ar_phi") != 1), F.col("ar_c") / (1 - F.col("ar_phi"))).alias("mu"),
        F.when(ok, F.sqrt(ssr / (F.col("n_obs") - 1))).alias("ar_sigma"),
        F.coalesce(F.abs(phi) < 1, F.lit(False)).alias("stationary"),
    )


def fit_candidates(stats: DataFrame) -> DataFrame:
    """Model table: one row per series, window and defined candidate.

    Columns ``item_id, window, model, n_obs, trained_through, params, sigma``;
    ``params`` is a ``array<double>`` whose layout depends on the model:
    mean ``[mean]``, naive ``[y_T]``, seasonal_naive the last seven values
    oldest first, drift ``[y_T, slope]``, ar1 ``[c, phi, y_T]``.
    """
    s = ar1_from_stats(stats)
    T = F.col("n_obs")
    specs = [
        ("mean", T >= 1, F.array("y_mean"), F.coalesce(F.col("y_sd"), F.lit(0.0))),
        ("naive", T >= 1, F.array("y_last"), F.coalesce(F.col("naive_sd"), F.lit(0.0))),
        ("seasonal_naive", T >= SEASON, F.col("last_week"), F.coalesce(F.col("season_sd"), F.lit(0.0))),
        (
            "drift",
            T >= 2,
            F.array("y_last", (F.col("y_last") - F.col("y_first")) / (T - 1)),
            F.coalesce(F.col("drift_sd"), F.lit(0.0)),
        ),
        ("ar1", F.abs("phi") < 1 - UNIT_ROOT_MARGIN, F.array("intercept", "phi", "y_last"), F.col("ar_sigma")),
    ]
    options = F.array(
        *[
            F.when(
                defined,
                F.struct(
                    F.lit(name).alias("model"),
                    params.cast("array<double>").alias("params"),
                    sigma.cast("double").alias("sigma"),
                ),
            )
            for name, defined, params, sigma in specs
        ]
    )
    return (
        s.select("item_id", "window", "n_obs", "trained_through", F.explode(options).alias("m"))
        .where(F.col("m").isNotNull())
        .select("item_id", "window", "m.model", F.col("n_obs").cast("long"), "trained_through", "m.params", "m.sigma")
    )


def forecast_mean(step: Column) -> Column:
    """h-step forecast mean of a model-table row (``model``, ``params``) at step ``step``."""
    p = F.col("params")
    phi = p[1]
    phi_h = F.pow(phi, step)
    ar = p[0] * (1 - phi_h) / (1 - phi) + phi_h * p[2]
    return (
        F.when(F.col("model") == "mean", p[0])
        .when(F.col("model") == "naive", p[0])
        .when(F.col("model") == "seasonal_naive", F.element_at(p, (F.pmod(step - 1, F.lit(SEASON)) + 1).cast("int")))
        .when(F.col("model") == "drift", p[0] + step * p[1])
        .when(F.col("model") == "ar1", ar)
    )


def forecast_se(step: Column) -> Column:
    """h-step forecast standard error of a model-table row."""
    T = F.col("n_obs").cast("double")
    sigma = F.col("sigma")
    phi2 = F.pow(F.col("params")[1], 2)
    ar_factor = (1 - F.pow(phi2, step)) / (1 - phi2)
    return (
        F.when(F.col("model") == "mean", sigma * F.sqrt(1 + 1 / T))
        .when(F.col("model") == "naive", sigma * F.sqrt(step.cast("double")))
        .when(F.col("model") == "seasonal_naive", sigma * F.sqrt(F.floor((step - 1) / SEASON) + 1))
        .when(F.col("model") == "drift", sigma * F.sqrt(step * (1 + step / F.greatest(T - 1, F.lit(1.0)))))
        .when(F.col("model") == "ar1", sigma * F.sqrt(ar_factor))
    )


def quantile_columns(mean: Column, se: Column, levels: Sequence[float] = LEVELS) -> list[Column]:
    """Normal quantile forecasts ``q10 .. q90`` from a mean and standard error."""
    return [(mean + F.lit(Z_SCORES[l]) * se).alias(level_column(l)) for l in levels]


def holdout_rows(series: DataFrame, windows: Sequence[int], horizon: int) -> DataFrame:
    """Scored days per window: ``item_id, window, step, date, y`` for the ``horizon`` days after the cut."""
    wins = F.array(*[F.lit(int(w)) for w in windows])
    cut = _cut(F.col("window"), horizon)
    rows = series.select("item_id", "date", "y", "idx", "n", F.explode(wins).alias("window")).where(
        (F.col("idx") >= cut) & (F.col("idx") < cut + horizon) & (cut >= 1)
    )
    return rows.select(
        "item_id", "window", (F.col("idx") - _cut(F.col("window"), horizon) + 1).alias("step"), "date", "y"
    )


def backtest_forecasts(series: DataFrame, windows: Sequence[int], horizon: int) -> DataFrame:
    """Every candidate's forecast (mean and quantiles) next to each holdout value."""
    models = fit_candidates(training_stats(series, windows, horizon))
    scored = holdout_rows(series, windows, horizon).join(models, ["item_id", "window"], "inner")
    step = F.col("step")
    return scored.select(
        "item_id", "window", "model", "step", "date", "y",
        forecast_mean(step).alias("mean"), forecast_se(step).alias("se"),
    )


def rmse_scores(forecasts: DataFrame) -> DataFrame:
    """RMSE per series, candidate and window."""
    err = F.col("y") - F.col("mean")
    return forecasts.groupBy("item_id", "model", "window").agg(F.sqrt(F.avg(err * err)).alias("rmse"))


def best_models(scores: DataFrame) -> DataFrame:
    """Lowest-RMSE candidate per series; ties go to closed forms, then to the alphabetically first model."""
    return scores.groupBy("item_id").agg(
        F.min(F.struct("rmse", F.col("model").isin(*RECURSIVE).alias("recursive"), "model")).alias("b")
    ).select("item_id", F.col("b.model").alias("model"), F.col("b.rmse").alias("rmse"))


def forecast_from_models(models: DataFrame, horizon: int, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Future forecasts from a model table: ``item_id, model, timestamp, mean, q10..q90``.

    Day 1 is the day after ``trained_through``. Closed forms are evaluated in SQL, recursive models by
    ``sessioncast.operators.recursive``.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    recursive = F.col("model").isin(*RECURSIVE)
    return closed_forecasts(models.where(~recursive), horizon, levels).union(forecast_recursive(models.where(recursive), horizon, levels))


def closed_forecasts(models: DataFrame, horizon: int, levels: Sequence[float] = LEVELS) -> DataFrame:
    """``forecast_from_models`` for closed forms only."""
    steps = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    mean = forecast_mean(F.col("step"))
    se = forecast_se(F.col("step"))
    return steps.select(
        "item_id",
        "model",
        F.date_add("trained_through", F.col("step")).alias("timestamp"),
        mean.alias("mean"),
        *quantile_columns(mean, se, levels),
    )


def weight_grid(models: Sequence[str], steps: int) -> list[tuple[float, ...]]:
    """All weight vectors over ``models`` with weights in multiples of 1/steps summing to 1."""
    def compositions(total: int, parts: int):
        if parts == 1:
            yield (total,)
            return
        for first in range(total, -1, -1):
            for rest in compositions(total - first, parts - 1):
                yield (first, *rest)

    return [tuple(c / steps for c in combo) for combo in compositions(steps, len(models))]


def blend_scores(forecasts: DataFrame, models: Sequence[str] = CANDIDATES, steps: int = 4) -> DataFrame:
    """Holdout RMSE of every weighted blend of the candidates on a fixed weight grid, per series.

    For weights ``w`` the blend's mean squared error is ``w'Aw - 2w'b + c`` with
    ``A = avg(f_m f_n)``, ``b = avg(y f_m)``, ``c = avg(y^2)``, so one grouped
    aggregate of the holdout rows gives everything; each grid point is then
    scored on that one row per series. Blends that give weight to a candidate
    that is undefined for a series have no score there and are left out.
    """
    wide = forecasts.groupBy("item_id", "window", "step", "y").pivot("model", list(models)).agg(F.first("mean"))
    m = list(models)
    stats = [F.avg(F.col("y") * F.col("y")).alias("c")]
    stats += [F.avg(F.col("y") * F.col(a)).alias(f"b_{a}") for a in m]
    stats += [F.avg(F.col(a) * F.col(b)).alias(f"a_{a}_{b}") for i, a in enumerate(m) for b in m[i:]]
    suff = wide.groupBy("item_id", "window").agg(*stats)
    grid = weight_grid(m, steps)
    points = F.array(
        *[F.struct(*[F.lit(w).alias(name) for w, name in zip(vec, m)]) for vec in grid]
    )
    per_point = suff.select("*", F.explode(points).alias("w"))

    def cross(a: str, b: str) -> Column:
        key = f"a_{a}_{b}" if m.index(a) <= m.index(b) else f"a_{b}_{a}"
        weight = F.col(f"w.{a}") * F.col(f"w.{b}")
        return F.when(weight == 0, 0.0).otherwise(weight * F.col(key))

    quad = sum((cross(a, b) for a in m for b in m), F.lit(0.0))
    lin = sum((F.when(F.col(f"w.{a}") == 0, 0.0).otherwise(F.col(f"w.{a}") * F.col(f"b_{a}")) for a in m), F.lit(0.0))
    error = quad - 2 * lin + F.col("c")
    mse = F.when(error.isNotNull(), F.greatest(error, F.lit(0.0)))
    weights = F.map_from_arrays(F.array(*[F.lit(a) for a in m]), F.array(*[F.col(f"w.{a}") for a in m]))
    return per_point.select("item_id", "window", weights.alias("weights"), F.sqrt(mse).alias("rmse")).where("rmse is not null")


def best_blends(scores: DataFrame) -> DataFrame:
    """Lowest-RMSE blend per series and window; ties go to the smallest weights text."""
    ranked = scores.withColumn("_key", F.to_json("weights"))
    best = ranked.groupBy("item_id", "window").agg(F.min(F.struct("rmse", "_key")).alias("b"))
    return best.select(
        "item_id", "window", F.col("b.rmse").alias("rmse"), F.from_json("b._key", "map<string,double>").alias("weights")
    )


def blend_forecasts(forecasts: DataFrame, weights: DataFrame, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Weighted average of candidate forecasts (mean and each quantile) per series and day.

    ``forecasts`` is ``forecast_from_models`` output; ``weights`` has ``item_id``
    and a ``weights`` map from model name to weight. Series without weights,
    too short for a holdout, get the mean model.
    """
    cols = ["mean", *[level_column(l) for l in levels]]
    chosen = F.coalesce("weights", F.create_map(F.lit("mean"), F.lit(1.0)))
    weighted = forecasts.join(weights.select("item_id", "weights"), "item_id", "left").withColumn(
        "_w", F.coalesce(chosen[F.col("model")], F.lit(0.0))
    ).where("_w > 0")
    return weighted.groupBy("item_id", "timestamp").agg(*[F.sum(F.col("_w") * F.col(c)).alias(c) for c in cols])
