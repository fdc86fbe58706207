"""Reference SQL (DuckDB dialect) for the table-upkeep and share-catalog jobs, over
views named ``table_audit``, ``table_files`` and ``shared_catalog``."""

_COMMITS = """
commits AS (SELECT DISTINCT * FROM table_audit)
"""

TABLE_COMMIT_HISTORY = f"""
WITH {_COMMITS},
live AS (SELECT table_path, version, count(*) AS live_files FROM table_files GROUP BY 1, 2)
SELECT c.*, coalesce(l.live_files, 0) AS live_files
FROM commits c LEFT JOIN live l USING (table_path, version)
ORDER BY table_path, version DESC
"""

CURRENT_VERSION_PER_TABLE = f"""
WITH {_COMMITS}
SELECT table_path, max(version) AS current_version,
       arg_max(committed_at, version) AS committed_at,
       arg_max(operation, version) AS last_operation, count(*) AS commits,
       max(version) + 1 - count(*) AS missing_versions,
       count(*) FILTER (WHERE operation = 'RESTORE') AS restores
FROM commits GROUP BY table_path
"""

DAILY_TABLE_GROWTH = f"""
WITH {_COMMITS},
daily AS (
  SELECT table_path, CAST(timezone('UTC', committed_at) AS DATE) AS day, count(*) AS commits,
         CAST(coalesce(sum(rows_written), 0) AS BIGINT) AS rows_written,
         CAST(sum(files_added - files_removed) AS BIGINT) AS net_files
  FROM commits GROUP BY 1, 2)
SELECT *, CAST(sum(rows_written) OVER w AS BIGINT) AS cumulative_rows,
       CAST(sum(net_files) OVER w AS BIGINT) AS cumulative_net_files
FROM daily WINDOW w AS (PARTITION BY table_path ORDER BY day
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COMPACTION_PLAN_1GIB = """
WITH parts AS (
  SELECT table_path, partition_values, count(*) AS n, sum(size_bytes) AS b,
         count(*) FILTER (WHERE size_bytes < 1073741824) AS ns,
         sum(size_bytes) FILTER (WHERE size_bytes < 1073741824) AS bs
  FROM table_files GROUP BY 1, 2),
t AS (
  SELECT table_path, sum(n) AS files_before, sum(b) AS bytes, sum(ns) AS small_files,
         sum(n) - sum(CASE WHEN ns >= 2 THEN ns ELSE 0 END)
                + sum(CASE WHEN ns >= 2 THEN ceil(bs / 1073741824) ELSE 0 END) AS files_after
  FROM parts GROUP BY 1),
known AS (SELECT DISTINCT table_path FROM table_audit)
SELECT t.table_path, k.table_path IS NOT NULL AS is_table,
       CASE WHEN k.table_path IS NOT NULL THEN 'ok' ELSE 'not_a_table' END AS status,
       CASE WHEN k.table_path IS NOT NULL THEN CAST(files_before AS BIGINT) END AS files_before,
       CASE WHEN k.table_path IS NOT NULL THEN CAST(bytes AS BIGINT) END AS bytes,
       CASE WHEN k.table_path IS NOT NULL THEN CAST(small_files AS BIGINT) END AS small_files,
       CASE WHEN k.table_path IS NOT NULL THEN CAST(files_after AS BIGINT) END AS files_after
FROM t LEFT JOIN known k USING (table_path)
"""

SHARED_TABLE_NAMES = """
SELECT DISTINCT share, schema, name FROM shared_catalog ORDER BY share, schema, name
"""

SHARED_NAME_RESOLUTION = """
WITH e AS (SELECT DISTINCT share, schema, name, location, format FROM shared_catalog)
SELECT lower(concat_ws('.', share, schema, name)) AS ref,
       count(DISTINCT (share, schema, name, location)) AS entries,
       list_sort(list(DISTINCT location)) AS locations,
       list_sort(list(DISTINCT format)) AS formats,
       count(DISTINCT location) > 1 AS ambiguous
FROM e GROUP BY 1
"""

UNUSED_FILES_AFTER_30_DAYS = """
WITH needed AS (
  SELECT table_path, coalesce(max(version) FILTER (
           WHERE committed_at < TIMESTAMPTZ '2026-03-02 00:00:00+00'), -1) AS oldest
  FROM table_audit GROUP BY table_path),
versions AS (
  SELECT table_path, oldest AS version FROM needed
  UNION SELECT a.table_path, a.version FROM table_file_actions a
  JOIN needed n ON n.table_path = a.table_path AND a.version > n.oldest),
used AS (
  SELECT v.table_path, v.version, a.file_path FROM versions v
  JOIN table_file_actions a ON a.table_path = v.table_path AND a.version <= v.version
  GROUP BY ALL HAVING arg_max(a.action, a.version) = 'add')
SELECT DISTINCT f.table_path, f.file_path, f.size_bytes,
  (SELECT max(a.version) FROM table_file_actions a
   WHERE a.file_path = f.file_path AND a.action = 'remove') AS removed_version
FROM table_files f JOIN needed n ON n.table_path = f.table_path
WHERE f.modification_time < TIMESTAMPTZ '2026-03-02 00:00:00+00'
  AND f.file_path NOT IN (SELECT file_path FROM used)
"""
