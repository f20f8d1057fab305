"""Check SQL (DuckDB dialect) for raw-forecast and order jobs."""

_LEVELS = ", ".join(f"q{l}0" for l in range(1, 10))
_BAD = " + ".join(f"(CASE WHEN isfinite({c}) THEN 0 ELSE 1 END)" for c in ["mean"] + [f"q{l}0" for l in range(1, 10)])
_FINITE_LIST = "list_filter([" + _LEVELS + "], lambda x: isfinite(x))"

FORECAST_VALIDITY_CHECK_SQL = f"""
WITH g AS (
  SELECT item_id, timestamp, mean, {_LEVELS}, count(*) AS copies FROM raw_forecasts GROUP BY ALL
),
r AS (
  SELECT item_id, timestamp, copies, {_BAD.replace('isfinite(', 'coalesce(isfinite(').replace(') THEN 0', '), false) THEN 0')} AS bad,
         {_FINITE_LIST} <> list_sort({_FINITE_LIST}) AS crossed
  FROM g
),
s AS (
  SELECT item_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(DISTINCT timestamp) AS BIGINT) AS distinct_days,
         min(timestamp) AS first_day, max(timestamp) AS last_day,
         CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
         CAST(sum(bad * copies) AS BIGINT) AS bad_cells,
         CAST(sum(CASE WHEN crossed THEN copies ELSE 0 END) AS BIGINT) AS crossed_rows
  FROM r GROUP BY item_id
)
SELECT *, distinct_days = 90 AND last_day - first_day = 89 AND repeated_rows = 0 AND bad_cells = 0
          AND crossed_rows = 0 AS passed
FROM s
"""

RAW_FORECAST_CSV_ROUNDTRIP_SQL = f"""
SELECT item_id, timestamp, mean, {_LEVELS} FROM raw_forecasts
"""

ORDER_PRIORITY_DAILY_SERIES_SQL = """
WITH kept AS (
  SELECT o_orderpriority AS item_id, CAST(o_orderdate AS DATE) AS d FROM orders
  WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL
),
daily AS (SELECT item_id, d, count(*) AS n FROM kept GROUP BY 1, 2),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM kept),
items AS (SELECT DISTINCT item_id FROM kept)
SELECT i.item_id, c.d AS timestamp, CAST(coalesce(x.n, 0) AS DOUBLE) AS target
FROM items i CROSS JOIN cal c LEFT JOIN daily x ON x.item_id = i.item_id AND x.d = c.d
"""

FORECAST_REPORT_SQL = """
SELECT item_id, timestamp,
       CASE WHEN isfinite(q30) THEN ceil(q30) ELSE q30 END AS p_30,
       CASE WHEN isfinite(q50) THEN ceil(q50) ELSE q50 END AS "forecast(p_50)",
       CASE WHEN isfinite(q90) THEN ceil(q90) ELSE q90 END AS p_90
FROM raw_forecasts
"""
