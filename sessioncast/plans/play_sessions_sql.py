"""Check SQL (DuckDB dialect) for the play-session jobs, used to test them.

Each constant is a complete query over a view named ``plays``. They share one
straightforward formulation: a per-user window over all valid plays.
"""

# Valid plays and their session ids, as common table expressions.
VALID_SESSIONIZED_PLAYS_CTE = r"""
WITH parts AS (
  SELECT user_id, track_id,
         regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', 1) AS d,
         regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', 3) AS t,
         regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', 4) AS f,
         regexp_extract(timestamp, '^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$', 5) AS z
  FROM plays
  WHERE user_id IS NOT NULL
    AND regexp_full_match(timestamp, '^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
),
parsed AS (
  SELECT user_id, track_id,
         TRY_CAST(d || 'T' || t || substr(f, 1, 7) || CASE WHEN z IN ('', 'Z') THEN '+00:00' ELSE z END AS TIMESTAMPTZ) AS tz
  FROM parts
  WHERE substr(t, 1, 2) <= '23'
),
valid AS (
  SELECT user_id, track_id, make_timestamp(epoch_us(tz)) AS ts, epoch_us(tz) // 1000000 AS sec,
         CAST(to_timestamp(epoch_us(tz) // 1000000) AT TIME ZONE 'UTC' AS DATE) AS date
  FROM parsed WHERE tz IS NOT NULL
),
flagged AS (
  SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) <= 1200 THEN 0 ELSE 1 END AS opens
  FROM valid
),
sessionized AS (
  SELECT user_id, ts, sec, date,
         CAST(sum(opens) OVER (PARTITION BY user_id ORDER BY sec
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_id
  FROM flagged
)
"""

SESSIONIZE_PLAYS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, ts, date, session_id FROM sessionized
"""

SESSION_TOTALS_PER_USER_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions FROM sessionized GROUP BY user_id
"""

TOP_USERS_WITH_TIES_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
totals AS (SELECT user_id, CAST(max(session_id) AS BIGINT) AS total_sessions FROM sessionized GROUP BY user_id)
SELECT user_id, total_sessions, CAST(rank() OVER (ORDER BY total_sessions DESC) AS INTEGER) AS rank
FROM totals QUALIFY rank() OVER (ORDER BY total_sessions DESC) <= 1
"""

DAILY_SESSIONS_ALL_USERS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, date, CAST(count(DISTINCT session_id) AS BIGINT) AS number_of_sessions
FROM sessionized GROUP BY user_id, date
"""

DENSE_DAILY_SESSIONS_SHARED_CALENDAR_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
daily AS (SELECT user_id, date, count(DISTINCT session_id) AS n FROM sessionized GROUP BY user_id, date),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily),
users AS (SELECT DISTINCT user_id FROM daily)
SELECT u.user_id, c.date, CAST(coalesce(d.n, 0) AS BIGINT) AS number_of_sessions
FROM users u CROSS JOIN cal c LEFT JOIN daily d ON d.user_id = u.user_id AND d.date = c.date
"""

DENSE_DAILY_SESSIONS_PER_USER_SPAN_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
daily AS (SELECT user_id, date, count(DISTINCT session_id) AS n FROM sessionized GROUP BY user_id, date),
spans AS (SELECT user_id, min(date) AS lo, max(date) AS hi FROM daily GROUP BY user_id),
cal AS (SELECT user_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT c.user_id, c.date, CAST(coalesce(d.n, 0) AS BIGINT) AS number_of_sessions
FROM cal c LEFT JOIN daily d ON d.user_id = c.user_id AND d.date = c.date
"""

TOP_USER_DAILY_SESSIONS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
daily AS (SELECT user_id, date, count(DISTINCT session_id) AS n FROM sessionized GROUP BY user_id, date),
totals AS (SELECT user_id, max(session_id) AS total FROM sessionized GROUP BY user_id),
kept AS (SELECT user_id FROM totals WHERE total = (SELECT max(total) FROM totals)),
kd AS (SELECT d.* FROM daily d JOIN kept USING (user_id)),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM kd)
SELECT k.user_id, c.date, CAST(coalesce(kd.n, 0) AS BIGINT) AS number_of_sessions
FROM kept k CROSS JOIN cal c LEFT JOIN kd ON kd.user_id = k.user_id AND kd.date = c.date
"""

TOP_USER_SERIES_VALIDATION_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
daily AS (SELECT user_id, date FROM sessionized GROUP BY user_id, date),
totals AS (SELECT user_id, max(session_id) AS total FROM sessionized GROUP BY user_id),
kept AS (SELECT user_id FROM totals WHERE total = (SELECT max(total) FROM totals)),
kd AS (SELECT d.* FROM daily d JOIN kept USING (user_id)),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM kd),
exported AS (SELECT c.date FROM kept k CROSS JOIN cal c),
per_date AS (SELECT date, count(*) AS n FROM exported GROUP BY date)
SELECT CAST(count_if(n > 1) AS BIGINT) AS duplicate_dates, min(date) AS first_date, max(date) AS last_date,
       CAST(sum(n) AS BIGINT) AS row_count, CAST(max(date) - min(date) + 1 AS INTEGER) AS expected_days,
       CAST(max(date) - min(date) + 1 - sum(n) AS BIGINT) AS shortfall,
       CAST(max(date) - min(date) + 1 - count(*) AS BIGINT) AS missing_days,
       count_if(n > 1) = 0 AND max(date) - min(date) + 1 = count(*) AS passed
FROM per_date
"""

DAILY_ACTIVE_LISTENERS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT date, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT (user_id, session_id)) AS BIGINT) AS sessions_active
FROM sessionized GROUP BY date
"""

LISTENER_ACTIVITY_SUMMARY_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, min(ts) AS first_play, max(ts) AS last_play, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions, CAST(count(DISTINCT date) AS BIGINT) AS active_days
FROM sessionized GROUP BY user_id
"""

SESSION_SUMMARY_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS play_count,
       CAST(max(sec) - min(sec) AS BIGINT) AS duration_seconds
FROM sessionized GROUP BY user_id, session_id
"""

SESSIONS_CROSSING_MIDNIGHT_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, session_id, min(date) AS first_date, max(date) AS last_date,
       CAST(count(DISTINCT date) AS INTEGER) AS days_active
FROM sessionized GROUP BY user_id, session_id HAVING count(DISTINCT date) > 1
"""

SESSION_SIZE_HISTOGRAM_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
sizes AS (SELECT user_id, session_id, count(*) AS play_count FROM sessionized GROUP BY user_id, session_id)
SELECT CAST(play_count AS BIGINT) AS play_count, CAST(count(*) AS BIGINT) AS sessions FROM sizes GROUP BY play_count
"""

HOURLY_SESSION_STARTS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
starts AS (SELECT user_id, session_id, min(sec) AS s FROM sessionized GROUP BY user_id, session_id)
SELECT CAST((s % 86400) // 3600 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS sessions FROM starts GROUP BY 1
"""

SESSION_GAP_SENSITIVITY_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
gaps AS (SELECT sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) AS g FROM valid),
limits AS (SELECT unnest([300, 600, 1200, 1800, 3600]) AS lim)
SELECT CAST(lim AS INTEGER) AS gap_seconds,
       CAST((SELECT count(*) FROM gaps WHERE g IS NULL OR g > lim) AS BIGINT) AS total_sessions
FROM limits
"""

# The estimate jobs count exactly, so exact SQL states their results (a stricter check than their bounds).
APPROX_DAILY_DISTINCT_LISTENERS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT date, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners FROM valid GROUP BY date
"""

APPROX_HEAVY_LISTENERS_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
counts AS (SELECT user_id, count(*) AS plays FROM valid GROUP BY user_id)
SELECT user_id, CAST(plays AS BIGINT) AS plays FROM counts WHERE plays >= 0.01 * (SELECT count(*) FROM valid)
"""

APPROX_DISTINCT_TRACKS_PER_LISTENER_SQL = VALID_SESSIONIZED_PLAYS_CTE + """
SELECT user_id, CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks FROM valid GROUP BY user_id
"""
