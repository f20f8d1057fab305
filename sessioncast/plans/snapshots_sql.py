"""Check SQL (DuckDB dialect) for the snapshot-file jobs, over a view ``series_files``."""

_LINES = """
WITH lines AS (
  SELECT folder, file_name, modified_at, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS t
  FROM series_files WHERE suffix(file_name, '.csv')
),
files AS (
  SELECT folder, file_name, max(modified_at) AS modified_at,
         CAST(count_if(line_no > 1 AND t IS NOT NULL AND t <> '') AS BIGINT) AS data_lines
  FROM lines GROUP BY folder, file_name
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name DESC) = 1 AS newest FROM files
),
rows AS (
  SELECT folder, file_name, modified_at, TRY_CAST(split_part(t, chr(9), 1) AS DATE) AS date,
         CASE WHEN isnan(TRY_CAST(trim(split_part(t, chr(9), 2)) AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(trim(split_part(t, chr(9), 2)) AS DOUBLE) END AS target
  FROM lines WHERE line_no > 1 AND t <> ''
)
"""

SERIES_SNAPSHOT_INVENTORY_SQL = _LINES + """
SELECT folder, file_name, modified_at, data_lines, newest FROM ranked
"""

LATEST_SERIES_SNAPSHOT_SQL = _LINES + """
SELECT r.folder AS item_id, r.date AS timestamp, r.target
FROM rows r JOIN ranked k ON k.folder = r.folder AND k.file_name = r.file_name WHERE k.newest
"""

MERGE_SERIES_SNAPSHOTS_SQL = _LINES + """
SELECT folder AS item_id, date AS timestamp,
       arg_max(target, (modified_at, file_name)) AS target, arg_max(file_name, (modified_at, file_name)) AS file_name
FROM rows GROUP BY folder, date
"""
