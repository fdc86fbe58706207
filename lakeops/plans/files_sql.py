"""Reference SQL (DuckDB dialect) for the landing-folder jobs, over views named
``landing_files`` and ``copy_manifest``."""

LANDING_FILE_CHECKSUMS = """
SELECT path, length AS listed_length, CAST(octet_length(content) AS BIGINT) AS content_length,
       md5(content) AS md5, octet_length(content) = length AS length_matches
FROM landing_files
"""

IDENTICAL_CONTENT_GROUPS = """
SELECT md5(content) AS md5, CAST(octet_length(content) AS BIGINT) AS content_length,
       count(*) AS files, list_sort(list(path)) AS paths
FROM landing_files GROUP BY 1, 2 HAVING count(*) >= 2
"""

FOLDER_SIZES_WITH_SUBFOLDERS = """
WITH f AS (
  SELECT path, length, string_split(path, '/') AS parts FROM landing_files),
folders AS (
  SELECT array_to_string(parts[1:i], '/') AS folder, length
  FROM (SELECT *, unnest(generate_series(1, len(parts) - 1)) AS i FROM f WHERE len(parts) > 1))
SELECT folder, CAST(len(string_split(folder, '/')) AS INTEGER) AS depth, count(*) AS files,
       CAST(coalesce(sum(length), 0) AS BIGINT) AS bytes
FROM folders GROUP BY folder
"""

MANIFEST_VERDICTS = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY copied_at DESC, status) AS rn
    FROM copy_manifest) WHERE rn = 1),
cur AS (SELECT path AS name, md5(content) AS current_md5,
               octet_length(content) AS current_length FROM landing_files)
SELECT coalesce(c.name, l.name) AS name,
       CASE WHEN c.name IS NULL THEN 'orphan'
            WHEN l.name IS NULL THEN 'missing'
            WHEN l.status IN ('failed', 'skipped') THEN l.status
            WHEN l.status = 'copied' AND (l.md5 IS DISTINCT FROM c.current_md5
                 OR l.length IS DISTINCT FROM c.current_length) THEN 'stale'
            ELSE 'ok' END AS verdict,
       l.md5 AS manifest_md5, c.current_md5
FROM cur c FULL JOIN latest l ON c.name = l.name
"""

SETTLED_FILES_TO_COPY = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY copied_at DESC, status) AS rn
    FROM copy_manifest) WHERE rn = 1),
ready AS (
  SELECT path AS name, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS md5
  FROM landing_files
  WHERE modification_time < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 5 MINUTE
    AND octet_length(content) = length)
SELECT r.name, r.length, r.md5, 'copied' AS status FROM ready r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.name = r.name AND l.status = 'copied'
                  AND l.length = r.length AND l.md5 = r.md5)
"""
