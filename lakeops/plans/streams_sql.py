"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs once the
whole source table has streamed."""

DISTINCT_REQUEST_SNAPSHOTS = """
SELECT DISTINCT * FROM request_history
"""

HOURLY_FINAL_REQUEST_COST = """
WITH final AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY end_time DESC NULLS LAST, status ASC) AS rn
    FROM request_history WHERE status <> 'Running') WHERE rn = 1)
SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end, count(*) AS requests,
       CAST(coalesce(sum(CASE WHEN data_processed_mb < 10 THEN 10 ELSE data_processed_mb END), 0)
            * 0.00005 AS DECIMAL(38,7)) AS cost_usd
FROM final GROUP BY 1, 2
"""

NEWEST_RUN_RECORDS = """
WITH ok AS (
  SELECT * FROM inventory_pages
  WHERE listing IN ('runs', 'run') AND status_code = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT'),
recs AS (
  SELECT workspace, fetched_at, page_id,
         unnest(from_json(body->'value', '["JSON"]')) AS rec,
         unnest(generate_series(0, CAST(json_array_length(body->'value') AS BIGINT) - 1)) AS pos
  FROM ok WHERE json_type(body, '$.value') = 'ARRAY'
  UNION ALL
  SELECT workspace, fetched_at, page_id, body::JSON, 0 FROM ok
  WHERE listing = 'run' AND json_type(body, '$.value') IS DISTINCT FROM 'ARRAY'),
runs AS (
  SELECT workspace, fetched_at, page_id, pos, rec->>'runId' AS runId,
         rec->>'pipelineName' AS pipelineName, rec->>'status' AS status,
         TRY_CAST(rec->>'runStart' AS TIMESTAMPTZ) AS runStart,
         TRY_CAST(rec->>'runEnd' AS TIMESTAMPTZ) AS runEnd,
         TRY_CAST(rec->>'durationInMs' AS BIGINT) AS durationInMs,
         TRY_CAST(rec->>'lastUpdated' AS TIMESTAMPTZ) AS lastUpdated
  FROM recs)
SELECT workspace, runId, pipelineName, status, runStart, runEnd, durationInMs, lastUpdated
FROM (SELECT *, row_number() OVER (PARTITION BY runId ORDER BY lastUpdated DESC NULLS LAST,
                                   fetched_at DESC, page_id DESC, pos DESC) AS rn
      FROM runs WHERE runId IS NOT NULL) WHERE rn = 1
"""

CREATED_FILE_LOG_LINES = """
SELECT event_id,
       strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') || ', Created, ' || path AS line
FROM file_events WHERE change_type = 'Created'
"""

FINAL_PATH_STATES = """
WITH changes AS (
  SELECT path, event_time, event_id, change_type, change_type <> 'Deleted' AS present,
         CASE WHEN change_type = 'Created' THEN 1 ELSE 0 END AS created
  FROM file_events WHERE path IS NOT NULL
  UNION ALL
  SELECT old_path, event_time, event_id, change_type, FALSE, 0
  FROM file_events WHERE change_type = 'Renamed' AND old_path IS NOT NULL)
SELECT path, arg_max(present, (event_time, event_id)) AS present,
       max(event_time) AS last_event_time,
       arg_max(change_type, (event_time, event_id)) AS last_change_type,
       CAST(sum(created) AS BIGINT) AS created_events
FROM changes GROUP BY path
"""

HOURLY_CREATED_PATHS_PER_SOURCE = """
SELECT split_part(path, '/', 2) AS source, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT path) AS created_paths
FROM file_events WHERE change_type = 'Created' GROUP BY 1, 2, 3
"""
