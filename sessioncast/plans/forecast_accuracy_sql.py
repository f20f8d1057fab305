"""Check SQL (DuckDB dialect) for forecast accuracy, over views ``plays`` and ``raw_forecasts``."""

from sessioncast.plans.play_sessions_sql import VALID_SESSIONIZED_PLAYS_CTE

FORECAST_ACCURACY_ON_ACTUALS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
daily AS (SELECT user_id, date, count(DISTINCT session_id) AS n FROM sessionized GROUP BY user_id, date),
known AS (SELECT min(date) AS a, max(date) AS b FROM daily),
passed AS (SELECT DISTINCT r.* FROM raw_forecasts r, known WHERE timestamp BETWEEN a AND b),
pairs AS (SELECT p.*, coalesce(n, 0) AS y FROM passed p LEFT JOIN daily d ON d.user_id = p.item_id AND d.date = p.timestamp)
SELECT item_id, count(DISTINCT timestamp) AS days,
       sqrt(avg((y - mean) * (y - mean)) FILTER (WHERE isfinite(mean))) AS rmse,
       avg(CASE WHEN y <= q30 THEN 1.0 ELSE 0.0 END) FILTER (WHERE isfinite(q30)) AS share_p30,
       avg(CASE WHEN y <= q50 THEN 1.0 ELSE 0.0 END) FILTER (WHERE isfinite(q50)) AS share_p50,
       avg(CASE WHEN y <= q90 THEN 1.0 ELSE 0.0 END) FILTER (WHERE isfinite(q90)) AS share_p90
FROM pairs GROUP BY item_id
"""
