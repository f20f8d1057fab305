"""Check SQL (DuckDB dialect) for play-log jobs that SQL can state exactly."""

from sessioncast.plans.play_sessions_sql import VALID_SESSIONIZED_PLAYS_CTE

_ISO = r"'^(\d{4}-\d{2}-\d{2})([T ])(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"

# Whether a time text is a valid ISO-8601 instant (shape, real calendar date, hour below 24).
_VALID_TIME = f"""(regexp_full_match(timestamp, {_ISO})
  AND substr(regexp_extract(timestamp, {_ISO}, 3), 1, 2) <= '23'
  AND TRY_CAST(regexp_extract(timestamp, {_ISO}, 1) AS DATE) IS NOT NULL)"""

PLAY_LINE_SHAPE_AUDIT_SQL = r"""
WITH l AS (
  SELECT file_name, line, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t FROM play_lines
)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
  CAST(count_if(t = '') AS BIGINT) AS blank_lines,
  CAST(count_if(t = 'user_id' || chr(9) || 'timestamp' || chr(9) || 'artist_id' || chr(9) || 'artist_name'
                     || chr(9) || 'track_id' || chr(9) || 'track_name') AS BIGINT) AS header_lines,
  CAST(count_if(t <> '' AND t <> 'user_id' || chr(9) || 'timestamp' || chr(9) || 'artist_id' || chr(9) || 'artist_name'
                     || chr(9) || 'track_id' || chr(9) || 'track_name'
                AND length(t) - length(replace(t, chr(9), '')) + 1 < 6) AS BIGINT) AS short_lines,
  CAST(count_if(length(t) - length(replace(t, chr(9), '')) + 1 > 6) AS BIGINT) AS long_lines,
  CAST(count_if(suffix(line, chr(13))) AS BIGINT) AS crlf_lines
FROM l GROUP BY file_name
"""

REPEATED_PLAYS_SQL = """
SELECT user_id, timestamp, artist_id, artist_name, track_id, track_name, CAST(count(*) AS BIGINT) AS copies
FROM plays GROUP BY ALL HAVING count(*) > 1
"""

TIMESTAMP_FORMAT_AUDIT_SQL = f"""
WITH c AS (
  SELECT CASE
    WHEN timestamp IS NULL THEN 'null'
    WHEN NOT {_VALID_TIME} THEN 'invalid'
    WHEN regexp_extract(timestamp, {_ISO}, 5) = '' THEN 'no_zone'
    WHEN regexp_extract(timestamp, {_ISO}, 5) <> 'Z' THEN 'offset'
    WHEN regexp_extract(timestamp, {_ISO}, 2) <> 'T' THEN 'invalid'
    WHEN regexp_extract(timestamp, {_ISO}, 4) = '' THEN 'utc'
    ELSE 'utc_fraction' END AS format
  FROM plays
)
SELECT format, CAST(count(*) AS BIGINT) AS rows FROM c GROUP BY format
"""

QUARANTINE_INVALID_PLAYS_SQL = f"""
SELECT * FROM (
  SELECT user_id, timestamp, artist_id, artist_name, track_id, track_name,
    CASE WHEN user_id IS NULL THEN 'null_user' WHEN timestamp IS NULL THEN 'null_time'
         WHEN NOT {_VALID_TIME} THEN 'bad_time' END AS reason
  FROM plays
) WHERE reason IS NOT NULL
"""

INSPECT_PLAY_TABLE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM plays
"""

INCREMENTAL_DAILY_SESSIONS_UPSERT_SQL = VALID_SESSIONIZED_PLAYS_CTE + """,
fresh AS (SELECT user_id AS series_id, date, count(DISTINCT session_id) AS n FROM sessionized GROUP BY 1, 2),
hist AS (
  SELECT series_id, date, sum(coalesce(number_of_sessions, 0)) AS n
  FROM (SELECT DISTINCT series_id, date, number_of_sessions FROM session_series WHERE date IS NOT NULL)
  GROUP BY 1, 2
)
SELECT coalesce(f.series_id, h.series_id) AS series_id, coalesce(f.date, h.date) AS date,
       CAST(coalesce(f.n, h.n) AS BIGINT) AS number_of_sessions
FROM fresh f FULL OUTER JOIN hist h ON f.series_id = h.series_id AND f.date = h.date
"""

# Valid log lines: user and time are the first two tab-separated fields.
VALID_LINE_PLAYS_CTE = f"""
WITH parsed AS (
  SELECT line_id, file_name, received_at,
         nullif(split_part(t, chr(9), 1), '') AS user_id, nullif(split_part(t, chr(9), 2), '') AS timestamp
  FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t FROM play_lines)
  WHERE t <> ''
),
valid AS (
  SELECT line_id, file_name, received_at, user_id,
    make_timestamp(epoch_us(TRY_CAST(regexp_extract(timestamp, {_ISO}, 1) || 'T' || regexp_extract(timestamp, {_ISO}, 3)
      || substr(regexp_extract(timestamp, {_ISO}, 4), 1, 7)
      || CASE WHEN regexp_extract(timestamp, {_ISO}, 5) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(timestamp, {_ISO}, 5) END
      AS TIMESTAMPTZ))) AS played_at
  FROM parsed WHERE user_id IS NOT NULL AND {_VALID_TIME}
)
"""

LATE_PLAY_LINES_SQL = VALID_LINE_PLAYS_CTE + """,
arrivals AS (SELECT received_at, max(played_at) AS latest FROM valid GROUP BY received_at),
marks AS (
  SELECT received_at, max(latest) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 1 HOUR AS watermark
  FROM arrivals
)
SELECT v.line_id, v.file_name, v.played_at, m.watermark,
       (epoch_us(m.watermark) - epoch_us(v.played_at)) / 1e6 AS lateness_seconds
FROM valid v JOIN marks m USING (received_at) WHERE v.played_at < m.watermark
"""

REPAIR_QUOTED_PLAY_LINES_SQL = r"""
WITH parts AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, '\r\z', ''), chr(9)) AS f FROM play_lines
)
SELECT line_id, file_name, line_no, nullif(f[1], '') AS user_id, nullif(f[2], '') AS timestamp, nullif(f[3], '') AS artist_id,
       nullif(f[4], '') AS artist_name, nullif(f[5], '') AS track_id, nullif(f[6], '') AS track_name
FROM parts WHERE len(list_filter(f[1:6], lambda x: starts_with(x, '"'))) > 0
"""
