"""Check SQL (DuckDB dialect) for the stored-series jobs, over a view ``session_series``."""

# Collapsed history and its gap-free version, as common table expressions.
DENSE_HISTORY_CTE = """
WITH collapsed AS (
  SELECT series_id, date, sum(coalesce(number_of_sessions, 0)) AS v
  FROM (SELECT DISTINCT series_id, date, number_of_sessions FROM session_series WHERE date IS NOT NULL)
  GROUP BY series_id, date
),
spans AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM collapsed GROUP BY series_id),
cal AS (SELECT series_id, lo, hi, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans),
dense AS (
  SELECT c.series_id, c.date, c.lo, c.hi, CAST(coalesce(x.v, 0) AS BIGINT) AS v
  FROM cal c LEFT JOIN collapsed x ON x.series_id = c.series_id AND x.date = c.date
)
"""

DENSIFY_SERIES_SQL = DENSE_HISTORY_CTE + """
SELECT series_id, date, v AS number_of_sessions FROM dense
"""

SERIES_CONTINUITY_REPORT_SQL = """
WITH per_date AS (
  SELECT series_id, date, count(*) AS n FROM session_series WHERE date IS NOT NULL GROUP BY series_id, date
)
SELECT series_id, min(date) AS first_date, max(date) AS last_date, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(max(date) - min(date) + 1 AS INTEGER) AS expected_days,
       CAST(max(date) - min(date) + 1 - sum(n) AS BIGINT) AS shortfall,
       CAST(count_if(n > 1) AS BIGINT) AS duplicate_dates,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       count_if(n > 1) = 0 AND max(date) - min(date) + 1 = count(*) AS passed
FROM per_date GROUP BY series_id
"""

DUPLICATE_SERIES_DATES_SQL = """
SELECT series_id, date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT number_of_sessions) AS BIGINT) AS distinct_values,
       CAST(count_if(number_of_sessions IS NULL) AS BIGINT) AS null_values
FROM session_series WHERE date IS NOT NULL GROUP BY series_id, date HAVING count(*) > 1
"""

SERIES_SUMMARY_STATS_SQL = DENSE_HISTORY_CTE + """,
runs AS (
  SELECT series_id, count(*) AS run FROM (
    SELECT series_id, date - CAST(row_number() OVER (PARTITION BY series_id ORDER BY date) AS INTEGER) AS island
    FROM dense WHERE v = 0)
  GROUP BY series_id, island
),
longest AS (SELECT series_id, max(run) AS longest FROM runs GROUP BY series_id)
SELECT d.series_id, CAST(count(*) AS BIGINT) AS days, CAST(sum(v) AS BIGINT) AS total, avg(v) AS mean,
       stddev_samp(v) AS stddev, CAST(max(v) AS BIGINT) AS max, CAST(count_if(v = 0) AS BIGINT) AS zero_days,
       CAST(coalesce(any_value(l.longest), 0) AS BIGINT) AS longest_zero_run
FROM dense d LEFT JOIN longest l USING (series_id) GROUP BY d.series_id
"""

SERIES_YEARLY_MEANS_SQL = DENSE_HISTORY_CTE + """
SELECT series_id, CAST(year(date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS days, avg(v) AS mean
FROM dense GROUP BY series_id, year(date)
"""

FORECAST_CALENDAR_SQL = """
WITH last AS (SELECT series_id, max(date) AS hi FROM session_series WHERE date IS NOT NULL GROUP BY series_id)
SELECT series_id AS item_id, CAST(step AS INTEGER) AS step, CAST(hi + CAST(step AS INTEGER) AS DATE) AS timestamp
FROM last, (SELECT unnest(range(1, 91)) AS step)
"""

BACKTEST_SPLIT_SQL = DENSE_HISTORY_CTE + """
SELECT series_id AS item_id, date AS timestamp, CAST(v AS DOUBLE) AS target,
       CASE WHEN hi - date < 90 THEN 'validation' ELSE 'train' END AS split
FROM dense WHERE hi - lo + 1 > 90
"""

WEEKDAY_PROFILE_SQL = DENSE_HISTORY_CTE + """
SELECT series_id, CAST(isodow(date) AS INTEGER) AS weekday, CAST(count(*) AS BIGINT) AS days, avg(v) AS mean
FROM dense GROUP BY series_id, isodow(date)
"""
