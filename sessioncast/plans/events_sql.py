"""Check SQL (DuckDB dialect) for jobs over the shared ``events`` table."""

# Top user(s) of the event table and their gap-free daily session counts.
EVENTS_TOP_USER_DAILY_SERIES_SQL = r"""
WITH e AS (SELECT user_id, ts, epoch_us(ts) // 1000000 AS sec FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, CASE WHEN sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) <= 1200
                     THEN 0 ELSE 1 END AS opens FROM e),
s AS (SELECT user_id, CAST(ts AS DATE) AS d,
             sum(opens) OVER (PARTITION BY user_id ORDER BY sec
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f),
daily AS (SELECT user_id, d, count(DISTINCT sid) AS n FROM s GROUP BY 1, 2),
totals AS (SELECT user_id, max(sid) AS total FROM s GROUP BY 1),
winners AS (SELECT user_id FROM totals WHERE total = (SELECT max(total) FROM totals)),
kept AS (SELECT * FROM daily JOIN winners USING (user_id)),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM kept)
SELECT w.user_id, cal.d AS date, CAST(coalesce(kept.n, 0) AS BIGINT) AS number_of_sessions
FROM winners w CROSS JOIN cal LEFT JOIN kept ON kept.user_id = w.user_id AND kept.d = cal.d
"""
