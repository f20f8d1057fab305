"""Check SQL (DuckDB dialect) for the audience jobs, over a view ``plays``."""

from sessioncast.plans.play_sessions_sql import VALID_SESSIONIZED_PLAYS_CTE

WEEKLY_ARTIST_CHARTS_SQL = VALID_SESSIONIZED_PLAYS_CTE.replace("track_id", "artist_id, artist_name") + """,
heard AS (
  SELECT v.user_id, CAST(date_trunc('week', date) AS DATE) AS week, artist_name,
         coalesce(artist_id, nullif(lower(trim(artist_name, ' ')), '')) AS artist
  FROM valid v
),
counted AS (
  SELECT week, artist, max(artist_name) AS artist_name, count(DISTINCT user_id) AS listeners
  FROM heard WHERE artist IS NOT NULL GROUP BY week, artist
)
SELECT week, artist, artist_name, listeners, CAST(rank() OVER (PARTITION BY week ORDER BY listeners DESC) AS INTEGER) AS rank
FROM counted QUALIFY rank <= 10
"""

WEEKLY_LISTENER_RETENTION_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
active AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM valid),
cohorts AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active_listeners,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
"""

PEAK_CONCURRENT_LISTENERS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
spans AS (SELECT user_id, session_id, min(ts) AS a, max(ts) AS b FROM sessionized GROUP BY user_id, session_id),
daily AS (
  SELECT CAST(d AS DATE) AS date, greatest(a, d) AS a, b
  FROM (SELECT a, b, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS d FROM spans)
),
instants AS (SELECT DISTINCT date, a AS t FROM daily),
loads AS (
  SELECT i.date, t, count(*) AS n FROM instants i JOIN daily d ON d.date = i.date AND d.a <= t AND d.b >= t GROUP BY i.date, t
)
SELECT date, max(n) AS peak_listeners, arg_min(t, (-n, t)) AS peak_at FROM loads GROUP BY date
"""
