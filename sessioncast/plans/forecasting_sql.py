"""Check SQL (DuckDB dialect) for the forecasting jobs, over a view ``session_series``.

The same closed-form candidates, written as plain SQL: training statistics per
series and window, then every candidate's forecast next to each holdout value.
"""

from statistics import NormalDist

from sessioncast.plans.stored_series_sql import DENSE_HISTORY_CTE

# Standard normal quantiles of the levels 0.1 .. 0.9, as SQL rows (level, z).
_Z_ROWS = ", ".join(f"(CAST({l / 10} AS DOUBLE), {NormalDist().inv_cdf(l / 10)!r})" for l in range(1, 10))


def _candidate_forecasts(windows: str) -> str:
    """CTEs ending in ``fc(item_id, w, model, h, y, mean, se)`` for the given window list."""
    return DENSE_HISTORY_CTE + f""",
ix AS (
  SELECT series_id AS item_id, date, CAST(v AS DOUBLE) AS y, CAST(date - lo AS BIGINT) AS idx,
         CAST(hi - lo + 1 AS BIGINT) AS n,
         lag(CAST(v AS DOUBLE)) OVER (PARTITION BY series_id ORDER BY date) AS lag1,
         lag(CAST(v AS DOUBLE), 7) OVER (PARTITION BY series_id ORDER BY date) AS lag7
  FROM dense
),
wins AS (SELECT unnest({windows}) AS w),
tr AS (SELECT ix.*, w, n - 90 * w AS cut FROM ix, wins WHERE idx < n - 90 * w),
st AS (
  SELECT item_id, w, max(cut) AS T, avg(y) AS m, stddev_pop(y) AS sd,
         max(CASE WHEN idx = cut - 1 THEN y END) AS yT, max(CASE WHEN idx = 0 THEN y END) AS y1,
         list(y ORDER BY idx) FILTER (WHERE idx >= cut - 7) AS lastweek,
         coalesce(sqrt(avg((y - lag1) * (y - lag1))), 0) AS naive_sd,
         coalesce(sqrt(avg((y - lag7) * (y - lag7))), 0) AS season_sd,
         coalesce(sqrt(var_pop(y - lag1)), 0) AS drift_sd,
         regr_slope(y, lag1) AS phi, regr_intercept(y, lag1) AS c, regr_sxx(y, lag1) AS sxx,
         regr_syy(y, lag1) AS syy, regr_sxy(y, lag1) AS sxy
  FROM tr GROUP BY item_id, w
),
ho AS (
  SELECT item_id, w, idx - (n - 90 * w) + 1 AS h, y FROM ix, wins
  WHERE n - 90 * w >= 1 AND idx >= n - 90 * w AND idx < n - 90 * w + 90
),
j AS (SELECT ho.h, ho.y, st.* FROM ho JOIN st USING (item_id, w)),
fc AS (
  SELECT item_id, w, 'mean' AS model, h, y, m AS mean, sd * sqrt(1 + 1 / T) AS se FROM j
  UNION ALL
  SELECT item_id, w, 'naive', h, y, yT, naive_sd * sqrt(h) FROM j
  UNION ALL
  SELECT item_id, w, 'seasonal_naive', h, y, lastweek[((h - 1) % 7) + 1], season_sd * sqrt(floor((h - 1) / 7) + 1)
  FROM j WHERE T >= 7
  UNION ALL
  SELECT item_id, w, 'drift', h, y, yT + h * (yT - y1) / (T - 1), drift_sd * sqrt(h * (1 + h / (T - 1)))
  FROM j WHERE T >= 2
  UNION ALL
  SELECT item_id, w, 'ar1', h, y,
         c * (1 - pow(phi, h)) / (1 - phi) + pow(phi, h) * yT,
         sqrt(greatest(syy - sxy * sxy / sxx, 0) / (T - 1)) * sqrt((1 - pow(phi * phi, h)) / (1 - phi * phi))
  FROM j WHERE T >= 3 AND sxx > 0 AND abs(phi) < 1 - 1e-9
),
scores AS (SELECT item_id, model, w, sqrt(avg((y - mean) * (y - mean))) AS rmse FROM fc GROUP BY item_id, model, w)
"""


AR1_PARAMETERS_SQL = DENSE_HISTORY_CTE + """,
ix AS (
  SELECT series_id AS item_id, CAST(v AS DOUBLE) AS y,
         lag(CAST(v AS DOUBLE)) OVER (PARTITION BY series_id ORDER BY date) AS x
  FROM dense
),
st AS (
  SELECT item_id, count(*) AS T, regr_slope(y, x) AS phi, regr_intercept(y, x) AS c,
         regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy
  FROM ix GROUP BY item_id
),
ok AS (SELECT *, T >= 3 AND coalesce(sxx, 0) > 0 AS good FROM st)
SELECT item_id, CAST(T AS BIGINT) AS n_obs,
       CASE WHEN good THEN phi END AS phi,
       CASE WHEN good THEN c END AS intercept,
       CASE WHEN good AND phi <> 1 THEN c / (1 - phi) END AS mu,
       CASE WHEN good THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (T - 1)) END AS sigma,
       coalesce(good AND abs(phi) < 1, false) AS stationary
FROM ok
"""

BACKTEST_RMSE_SCORES_SQL = _candidate_forecasts("[1]") + """
SELECT item_id, model, rmse FROM scores
"""

BEST_MODEL_PER_SERIES_SQL = _candidate_forecasts("[1]") + """
SELECT item_id, arg_min(model, (rmse, model)) AS model, min(rmse) AS rmse FROM scores GROUP BY item_id
"""

ROLLING_ORIGIN_RMSE_SQL = _candidate_forecasts("[1, 2, 3]") + """
SELECT item_id, model, CAST(w AS INTEGER) AS window, rmse FROM scores
"""

FORECAST_SKILL_VS_NAIVE_SQL = _candidate_forecasts("[1]") + """,
best AS (SELECT item_id, arg_min(model, (rmse, model)) AS model, min(rmse) AS rmse FROM scores GROUP BY item_id)
SELECT b.item_id, b.model, b.rmse AS best_rmse, n.rmse AS naive_rmse,
       CASE WHEN n.rmse <> 0 THEN 1 - b.rmse / n.rmse END AS skill
FROM best b LEFT JOIN scores n ON n.item_id = b.item_id AND n.model = 'naive'
"""

QUANTILE_COVERAGE_BACKTEST_SQL = _candidate_forecasts("[1]") + f""",
z AS (SELECT * FROM (VALUES {_Z_ROWS}) AS t(level, z))
SELECT model, level, CAST(count(*) AS BIGINT) AS pairs, avg(CASE WHEN y <= mean + z * se THEN 1.0 ELSE 0.0 END) AS coverage
FROM fc, z GROUP BY model, level
"""

QUANTILE_LOSS_BACKTEST_SQL = _candidate_forecasts("[1]") + f""",
z AS (SELECT * FROM (VALUES {_Z_ROWS}) AS t(level, z))
SELECT item_id, model,
       avg(CASE WHEN y >= mean + z * se THEN level * (y - (mean + z * se))
                ELSE (1 - level) * ((mean + z * se) - y) END) AS loss
FROM fc, z GROUP BY item_id, model
"""
