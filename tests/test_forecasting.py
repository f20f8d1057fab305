"""Forecasting jobs against check SQL, and candidate models on seeded series."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessioncast.operators import count_model as C
from sessioncast.operators import forecast as M
from sessioncast.operators import series as S
from sessioncast.plans import forecasting as P
from sessioncast.plans import forecasting_sql as Q
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (P.ar1_parameters, Q.AR1_PARAMETERS_SQL),
    (P.backtest_rmse_scores, Q.BACKTEST_RMSE_SCORES_SQL),
    (P.best_model_per_series, Q.BEST_MODEL_PER_SERIES_SQL),
    (P.rolling_origin_rmse, Q.ROLLING_ORIGIN_RMSE_SQL),
    (P.forecast_skill_vs_naive, Q.FORECAST_SKILL_VS_NAIVE_SQL),
    (P.quantile_coverage_backtest, Q.QUANTILE_COVERAGE_BACKTEST_SQL),
    (P.quantile_loss_backtest, Q.QUANTILE_LOSS_BACKTEST_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def _series(spark, values_by_key: dict[str, list[float]]):
    start = dt.date(2020, 1, 1)
    rows = [(k, start + dt.timedelta(days=i), float(v)) for k, vs in values_by_key.items() for i, v in enumerate(vs)]
    df = spark.createDataFrame(rows, "series_id string, date date, number_of_sessions double")
    dense = S.densify(df, "series_id", "date", "number_of_sessions", keep_span=True)
    return M.indexed_series(dense, "series_id", "date", "number_of_sessions")


def test_seeded_series(spark):
    rng = random.Random(7)
    ar = [0.0]
    for _ in range(1999):
        ar.append(0.7 * ar[-1] + rng.gauss(0, 1))
    series = _series(
        spark,
        {
            "constant": [5] * 200,
            "line": [2 + 0.5 * i for i in range(400)],
            "weekly": [(i % 7) * 3 for i in range(400)],
            "ar": ar,
            "single": [4],
            "zeros": [0] * 120,
        },
    )
    winners = {r.item_id: r for r in P.train_winners(series).collect()}
    # A straight line is fitted exactly by drift and by AR(1) with phi = 1.
    assert winners["line"].model in ("ar1", "drift") and winners["line"].rmse < 1e-6
    assert winners["weekly"].model == "seasonal_naive" and winners["weekly"].rmse < 1e-9
    assert winners["single"].model == "mean" and winners["single"].rmse is None
    assert winners["zeros"].rmse == 0.0
    params = {r.item_id: r for r in M.ar1_from_stats(M.training_stats(series, [0], 90)).collect()}
    assert abs(params["ar"].phi - 0.7) < 0.05
    assert params["constant"].phi is None and params["constant"].stationary is False

    fc = M.forecast_from_models(P.train_winners(series), 90)
    const = fc.where(F.col("item_id") == "constant").collect()
    assert len(const) == 90
    for row in const:
        assert all(abs(row[M.level_column(l)] - 5.0) < 1e-9 for l in M.LEVELS)
    days = fc.groupBy("item_id").agg(F.count("*").alias("n"), F.countDistinct("timestamp").alias("d")).collect()
    assert all(r.n == 90 and r.d == 90 for r in days)
    for row in fc.collect():
        qs = [row[M.level_column(l)] for l in M.LEVELS]
        assert all(math.isfinite(q) for q in qs) and qs == sorted(qs)


def test_holdout_values_never_change_fitted_parameters(spark):
    base = [float(i % 5) for i in range(300)]
    changed = base[:210] + [100.0] * 90
    a = M.fit_candidates(M.training_stats(_series(spark, {"s": base}), [1], 90))
    b = M.fit_candidates(M.training_stats(_series(spark, {"s": changed}), [1], 90))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_blend_scores_match_brute_force(spark):
    rng = random.Random(3)
    series = _series(spark, {"s": [rng.randint(0, 9) for _ in range(200)], "t": [float(i % 7) for i in range(150)]})
    fc = M.backtest_forecasts(series, [1], 90)
    scores = M.blend_scores(fc)
    rows = fc.where(F.col("item_id") == "s").collect()
    by_step: dict[int, dict] = {}
    for r in rows:
        by_step.setdefault(r.step, {"y": r.y})[r.model] = r.mean
    for r in scores.where(F.col("item_id") == "s").collect():
        err = [
            (v["y"] - sum(r.weights[m] * v[m] for m in M.CANDIDATES)) ** 2 for v in by_step.values()
        ]
        assert abs(r.rmse - math.sqrt(sum(err) / len(err))) < 1e-9
    best = {r.item_id: r.rmse for r in M.best_blends(scores).collect()}
    singles = {r.item_id: r.rmse for r in M.best_models(M.rmse_scores(fc)).collect()}
    assert all(best[k] <= singles[k] + 1e-12 for k in best)
    assert len(M.weight_grid(M.CANDIDATES, 4)) == 70


def test_ensemble_forecast_shape(spark):
    fc = P.ensemble_forecast(spark, data_dir("sf0.01"))
    counts = fc.groupBy("item_id").agg(F.count("*").alias("n")).collect()
    assert counts and all(r.n == 90 for r in counts)


def test_global_ar_recovers_shared_coefficient(spark):
    from sessioncast.operators import global_ar as G

    rng = random.Random(11)
    data = {}
    for k in range(20):
        level = 3 + k % 5
        y = [float(level)]
        for _ in range(399):
            y.append(level + 0.6 * (y[-1] - level) + rng.gauss(0, 1))
        data[f"s{k}"] = y
    series = _series(spark, data)
    rows = G.training_rows(series, [0], 90)
    phi, gamma = G.fit(rows)
    assert abs(phi[0] - 0.6) < 0.05
    assert all(abs(p) < 0.1 for p in phi[1:])
    fc = G.forecast(series, phi, gamma, G.step_errors(series, phi, gamma, 90), 90)
    got = fc.collect()
    assert len(got) == 20 * 90
    for r in got:
        qs = [r[M.level_column(l)] for l in M.LEVELS]
        assert qs == sorted(qs) and all(math.isfinite(q) for q in qs)


def test_every_series_is_forecast(spark):
    rng = random.Random(2)
    data = {"long": [rng.random() for _ in range(400)], "constant": [2.0] * 200, "eighty": [rng.random() for _ in range(80)], "five": [1.0, 2, 3, 4, 5], "one": [4.0]}
    series = _series(spark, data)
    for forecast in (P.every_series_blend(series), P.every_series_global_ar(series)):
        found = {r.item_id: (r.n, r.mean) for r in forecast.groupBy("item_id").agg(F.count("mean").alias("n"), F.avg("mean").alias("mean")).collect()}
        assert {item: n for item, (n, _) in found.items()} == dict.fromkeys(data, 90)
        assert found["one"][1] == 4 and found["five"][1] == 3


def test_global_ar_quantiles_cover_the_holdout(spark):
    from sessioncast.operators import global_ar as G

    rng = random.Random(12)
    data = {}
    for k in range(60):
        y = [5.0]
        for _ in range(399):
            y.append(5 + 0.5 * (y[-1] - 5) + rng.gauss(0, 1))
        data[f"s{k}"] = y
    series = _series(spark, data)
    phi, gamma = G.fit(G.training_rows(series, [1], 90))
    forecast = G.forecast(series, phi, gamma, G.step_errors(series, phi, gamma, 90, window=1), 90, window=1)
    actual = series.select("item_id", F.col("date").alias("timestamp"), "y")
    covered = forecast.join(actual, ["item_id", "timestamp"]).agg(*[F.avg((F.col("y") <= F.col(M.level_column(l))).cast("int")).alias(str(l)) for l in M.LEVELS]).first()
    assert all(abs(covered[str(l)] - l) < 0.1 for l in M.LEVELS)


def test_global_ar_jobs(spark):
    fc = P.global_ar_forecast(spark, data_dir("sf0.01"))
    assert fc.groupBy("item_id").count().where("count != 90").count() == 0
    scores = P.global_ar_backtest_rmse(spark, data_dir("sf0.01")).collect()
    assert scores and all(r.rmse >= 0 for r in scores)


def test_auto_arima_orders(spark):
    from sessioncast.operators import auto_arima as A

    rng = random.Random(5)
    ar, walk = [0.0], [0.0]
    for _ in range(599):
        ar.append(0.7 * ar[-1] + rng.gauss(0, 1))
        walk.append(walk[-1] + rng.gauss(0, 1))
    order, coef, _ = A.choose(np.array(ar))
    assert order.d == 0 and order.lags and abs(coef[1] - 0.7) < 0.1
    assert A.choose(np.array(walk))[0].d == 1
    series = _series(spark, {"ar": ar, "walk": walk, "one": [3.0]})
    fc = A.auto_arima_forecast(series, 90).collect()
    assert len(fc) == 3 * 90
    for r in fc:
        qs = [r[M.level_column(l)] for l in M.LEVELS]
        assert qs == sorted(qs) and all(math.isfinite(q) for q in qs)


def _arma(n: int, phi: float, theta: float, seed: int) -> np.ndarray:
    e = np.random.default_rng(seed).normal(size=n + 1)
    y = [0.0]
    for t in range(1, n + 1):
        y.append(phi * y[-1] + e[t] + theta * e[t - 1])
    return np.array(y[1:])


def test_moving_average_terms_are_recovered():
    from sessioncast.operators import auto_arima as A

    order, coef, sigma = A.choose(_arma(1500, 0.7, 0.4, 3))
    assert (order.lags, order.errors, order.d, order.weekly) == ((1,), (1,), 0, 0)
    assert abs(coef[1] - 0.7) < 0.06 and abs(coef[2] - 0.4) < 0.06 and abs(sigma - 1) < 0.05


def test_weekly_season_beats_plain_autoregression():
    from sessioncast.operators import auto_arima as A

    week = np.tile([1, 5, 2, 8, 3, 9, 0.0], 70)
    order, model, sigma = A.fit_series(week[:400], 3)
    assert order.weekly == 1 and np.abs(model.path(403, 90) - week[400:490]).max() < 1e-9 and sigma < 1e-9
    noisy = week + _arma(490, 0.5, 0, 4)
    order, model, _ = A.fit_series(noisy[:400], 3)
    x = np.column_stack([np.ones(393), *(noisy[7 - j : 400 - j] for j in range(1, 8))])
    coef = np.linalg.lstsq(x, noisy[7:400], rcond=None)[0]
    plain = [*noisy[:400]]
    for _ in range(90):
        plain.append(coef[0] + sum(c * plain[-j] for j, c in enumerate(coef[1:], 1)))
    error = lambda path: np.sqrt(np.mean((np.asarray(path) - noisy[400:]) ** 2))
    assert error(model.path(403, 90)) < error(plain[400:])


def test_error_effects_and_stability_match_plain_versions():
    from sessioncast.operators import auto_arima as A

    rng = np.random.default_rng(6)
    for lags in [(1,), (1, 2), (7,), (1, 2, 7), (2, 9)]:
        for _ in range(20):
            weights = rng.normal(0, 0.6, len(lags))
            stable = bool(np.all(np.abs(np.roots(A.polynomial(lags, weights, 1))) < 0.9999))
            assert A.stable(lags, weights, 1) == stable
            if stable:
                plain = [1.0]
                for t in range(1, 203):
                    plain.append(-sum(weight * plain[t - lag] for lag, weight in zip(lags, weights, strict=True) if t >= lag))
                assert all(np.allclose(A.effects(lags, weights, n), plain[:n], atol=1e-12) for n in (1, 5, 203))


def test_few_small_series_are_fitted_in_many_tasks(spark):
    from sessioncast.operators import auto_arima as A

    series = _series(spark, {f"s{i}": [float(i), 2, 3, 1, 5] for i in range(40)})
    tasks = A.fit_arima(series).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 4


def test_stored_models_are_forecast_in_many_tasks(spark, tmp_path):
    from sessioncast.operators import auto_arima as A
    from sessioncast.sources.models import load_models, save_models

    series = _series(spark, {f"s{i}": [float(i), 2, 3, 1, 5] for i in range(40)})
    save_models(A.fit_arima(series).withColumn("rmse", F.lit(0.0)).coalesce(1), str(tmp_path / "models"))
    ahead = M.forecast_from_models(load_models(spark, str(tmp_path / "models")), 90)
    assert ahead.count() == 40 * 90
    assert ahead.select(F.spark_partition_id().alias("task")).distinct().count() > 4


def test_each_kind_of_model_can_win(spark):
    """Two coupled days per step favour ARIMA; short noisy copies of one weekly pattern favour the shared model."""
    rng = np.random.default_rng(4)
    weekly = [2, 2, 3, 6, 9, 4, 1.0]
    data = {f"s{i}": [weekly[(t + i) % 7 if i > 40 else t % 7] * (1 + i % 3) + rng.normal(0, 1.5) for t in range(125)] for i in range(30)}
    swing = [1.0, -1.0]
    for _ in range(798):
        swing.append(1.98 * math.cos(0.4) * swing[-1] - 0.98 * swing[-2] + rng.normal(0, 0.01))
    series = _series(spark, data | {"swing": swing})
    winners = {r.item_id: r for r in P.train_winners(series).collect()}
    assert winners["swing"].model == "arima"
    assert "global" in {winners[name].model for name in data}
    assert len(winners) == 31


def test_candidates_are_ranked_on_the_same_days(spark, tmp_path):
    from sessioncast.sources.models import load_models

    week = [1, 5, 2, 8, 3, 9, 0.0]
    series = _series(spark, {"a": (week * 70)[:480], "b": (week[3:] + week[:3]) * 60, "short": [1.0] * 20})
    ranked = {r.model: r for r in P.rank_candidates(series, str(tmp_path / "models")).collect()}
    assert len(ranked) == 7 and {r.series for r in ranked.values()} == {2}
    assert ranked["arima"].rmse < ranked["mean"].rmse / 10
    assert all(r.rank == 1 + sum(o.rmse < r.rmse for o in ranked.values()) for r in ranked.values())
    assert {r.item_id for r in load_models(spark, str(tmp_path / "models")).collect()} == {"a", "b", "short"}
    assert P.rank_candidates(series.where("item_id = 'short'"), str(tmp_path / "none")).count() == 0


def test_candidate_definitions_on_a_hand_computed_series(spark):
    """y = 1, 3, 2, 6: mean 3 and spread sqrt(3.5); differences 2, -1, 4; drift 5/3 a day."""
    models = M.fit_candidates(M.training_stats(_series(spark, {"s": [1, 3, 2, 6], "line": [1, 2, 3, 4]}), [0], 90))
    rows = {(r.item_id, r.model, r.timestamp.day): r for r in M.closed_forecasts(models, 2).collect()}
    z = M.Z_SCORES[0.9]
    assert ("line", "ar1", 5) not in rows  # its slope is 1
    expected = {"mean": (3, math.sqrt(3.5 * 1.25)), "naive": (6, math.sqrt(7 * 2)), "drift": (6 + 10 / 3, math.sqrt((7 - 25 / 9) * 2 * (1 + 2 / 3)))}
    for model, (mean, se) in expected.items():
        row = rows["s", model, 6]
        assert abs(row["mean"] - mean) < 1e-9 and abs(row.q90 - mean - z * se) < 1e-9
    # Least squares of 3, 2, 6 on 1, 3, 2: slope -1/2, constant 14/3, squared residuals 49/6.
    row = rows["s", "ar1", 6]
    second = 14 / 3 - 0.5 * (14 / 3 - 0.5 * 6)
    assert abs(row["mean"] - second) < 1e-9 and abs(row.q90 - second - z * math.sqrt(49 / 18 * 1.25)) < 1e-9


def test_counts_are_whole_and_cover_later_days(spark):
    rng = np.random.default_rng(2)
    data = {f"s{i}": rng.negative_binomial(3, 3 / (3 + 0.3 * 1.25**i), 400).astype(float).tolist() for i in range(16)}
    series = _series(spark, data | {"one": [2.0], "zeros": [0.0] * 200})
    forecast = C.forecast_counts(series, 90, window=1).toPandas()
    columns = [M.level_column(level) for level in M.LEVELS]
    values = forecast[columns].to_numpy()
    assert (values >= 0).all() and (values == values.round()).all() and (np.diff(values) >= 0).all() and np.isfinite(forecast["mean"]).all()
    actual = forecast.merge(series.toPandas(), left_on=["item_id", "timestamp"], right_on=["item_id", "date"])
    for level, name in zip(M.LEVELS, columns, strict=True):
        assert (actual["y"] < actual[name]).mean() <= level + 0.1 and (actual["y"] <= actual[name]).mean() >= level - 0.1
    assert C.forecast_counts(series, 90).groupBy("item_id").count().where("count = 90").count() == 18
    short = C.forecast_counts(series.where("item_id = 'one'"), 90).collect()
    assert len(short) == 90 and {r["mean"] for r in short} == {2.0}
    assert C.forecast_counts(series.limit(0), 90).count() == 0
