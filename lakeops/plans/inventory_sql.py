"""Reference SQL (DuckDB dialect) for the inventory jobs, over views named
``inventory_pages`` and ``directory_pages``."""

# Latest usable fetch per url, and every record: value-array elements, or the bare object
# of a 'run' page.
_RECORDS = """
usable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn
    FROM inventory_pages
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') WHERE rn = 1),
recs AS (
  SELECT page_id, listing, subscription_id, resource_group, workspace, url, fetched_at,
         unnest(from_json(body->'value', '["JSON"]')) AS rec,
         unnest(generate_series(0, CAST(json_array_length(body->'value') AS BIGINT) - 1)) AS pos
  FROM usable WHERE json_type(body, '$.value') = 'ARRAY'
  UNION ALL
  SELECT page_id, listing, subscription_id, resource_group, workspace, url, fetched_at,
         body::JSON AS rec, 0 AS pos
  FROM usable WHERE listing = 'run' AND json_type(body, '$.value') IS DISTINCT FROM 'ARRAY'),
runs AS (
  SELECT workspace, fetched_at, page_id, pos, rec->>'runId' AS runId,
         rec->>'pipelineName' AS pipelineName, rec->>'status' AS status,
         rec->>'message' AS message,
         TRY_CAST(rec->>'runStart' AS TIMESTAMPTZ) AS runStart,
         TRY_CAST(rec->>'runEnd' AS TIMESTAMPTZ) AS runEnd,
         TRY_CAST(rec->>'durationInMs' AS BIGINT) AS durationInMs,
         rec->'invokedBy'->>'name' AS invokedBy_name,
         rec->'invokedBy'->>'invokedByType' AS invokedBy_invokedByType,
         TRY_CAST(rec->>'lastUpdated' AS TIMESTAMPTZ) AS lastUpdated
  FROM recs WHERE listing IN ('runs', 'run')),
latest_runs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY runId ORDER BY lastUpdated DESC NULLS LAST,
                                 fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM runs WHERE runId IS NOT NULL) WHERE rn = 1)
"""

RESOURCE_INVENTORY = f"""
WITH {_RECORDS}
SELECT subscription_id, resource_group, rec->>'id' AS id, rec->>'name' AS name,
       rec->>'type' AS type, rec->>'location' AS location, rec->>'kind' AS kind,
       rec->'sku'->>'name' AS sku_name, rec->'sku'->>'tier' AS sku_tier,
       CAST(rec->'tags' AS MAP(VARCHAR, VARCHAR)) AS tags
FROM recs WHERE listing = 'resources'
"""

PIPELINE_INVENTORY = f"""
WITH {_RECORDS},
p AS (SELECT workspace, rec,
             from_json(rec->'properties'->'activities',
                       '[{{"type":"VARCHAR","typeProperties":{{"pipeline":{{"referenceName":"VARCHAR"}}}}}}]')
               AS acts
      FROM recs WHERE listing = 'pipelines')
SELECT workspace, rec->>'id' AS id, rec->>'name' AS name, rec->>'etag' AS etag,
       rec->'properties'->'folder'->>'name' AS properties_folder_name,
       rec->'properties'->>'description' AS properties_description,
       CAST(coalesce(len(acts), 0) AS INTEGER) AS activity_count,
       coalesce(list_transform(list_filter(acts, lambda a: a.type = 'ExecutePipeline'),
                               lambda a: a.typeProperties.pipeline.referenceName), []) AS called,
       rec->'properties'->>'lastPublishTime' AS properties_lastPublishTime
FROM p
"""

TRIGGER_INVENTORY = f"""
WITH {_RECORDS}
SELECT workspace, rec->>'id' AS id, rec->>'name' AS name,
       rec->'properties'->>'type' AS properties_type,
       rec->'properties'->>'runtimeState' AS properties_runtimeState,
       rec->'properties'->'typeProperties'->'recurrence'->>'frequency' AS frequency,
       TRY_CAST(rec->'properties'->'typeProperties'->'recurrence'->>'interval' AS BIGINT) AS interval,
       rec->'properties'->'typeProperties'->'recurrence'->>'startTime' AS startTime,
       rec->'properties'->'typeProperties'->'recurrence'->>'timeZone' AS timeZone,
       coalesce(list_transform(from_json(rec->'properties'->'pipelines',
                                         '[{{"pipelineReference":{{"referenceName":"VARCHAR"}}}}]'),
                               lambda p: p.pipelineReference.referenceName), []) AS pipelines
FROM recs WHERE listing = 'triggers'
"""

RUN_STATUS_OF_LOOKED_UP_RUNS = f"""
WITH {_RECORDS},
asked AS (SELECT DISTINCT body::JSON->>'runId' AS runId FROM inventory_pages
          WHERE listing = 'run' AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND body::JSON->>'runId' IS NOT NULL),
lr AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY runId ORDER BY lastUpdated DESC NULLS LAST,
                                 fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM runs WHERE runId IN (SELECT runId FROM asked)) WHERE rn = 1)
SELECT workspace, runId, pipelineName, status, runStart, runEnd, durationInMs,
       invokedBy_name, invokedBy_invokedByType, lastUpdated, message
FROM lr
"""

LATEST_RUN_STATES = f"""
WITH {_RECORDS}
SELECT workspace, runId, pipelineName, status, runStart, runEnd, durationInMs,
       invokedBy_invokedByType, lastUpdated
FROM latest_runs
"""

RUN_STATS_PER_PIPELINE = f"""
WITH {_RECORDS}
SELECT workspace, pipelineName, count(*) AS runs,
       count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'InProgress') AS in_progress,
       avg(durationInMs) AS avg_duration_ms, max(durationInMs) AS max_duration_ms
FROM latest_runs GROUP BY 1, 2
"""

PIPELINE_CALL_CLOSURE = f"""
WITH RECURSIVE {_RECORDS},
defs AS (SELECT workspace, rec->>'name' AS name,
                from_json(rec->'properties'->'activities',
                          '[{{"type":"VARCHAR","typeProperties":{{"pipeline":{{"referenceName":"VARCHAR"}}}}}}]')
                  AS acts
         FROM recs WHERE listing = 'pipelines'),
edges AS (SELECT DISTINCT workspace, name AS pipeline, a.typeProperties.pipeline.referenceName AS callee
          FROM (SELECT workspace, name, unnest(acts) AS a FROM defs)
          WHERE a.type = 'ExecutePipeline' AND a.typeProperties.pipeline.referenceName IS NOT NULL
            AND name IS NOT NULL),
walk(workspace, pipeline, callee, depth) AS (
  SELECT workspace, pipeline, callee, 1 FROM edges
  UNION
  SELECT w.workspace, w.pipeline, e.callee, w.depth + 1
  FROM walk w JOIN edges e ON e.workspace = w.workspace AND e.pipeline = w.callee
  WHERE w.depth < (SELECT count(*) + 1 FROM edges))
SELECT w.workspace, w.pipeline, w.callee, CAST(min(w.depth) AS INTEGER) AS depth,
       bool_or(d.name IS NOT NULL) AS callee_exists
FROM walk w LEFT JOIN (SELECT DISTINCT workspace, name FROM defs) d
  ON d.workspace = w.workspace AND d.name = w.callee
GROUP BY 1, 2, 3
"""

DAILY_TRIGGER_FIRINGS = f"""
WITH {_RECORDS},
t AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT workspace, rec->>'name' AS trigger, rec->'properties' AS props,
           row_number() OVER (PARTITION BY workspace, rec->>'name'
                              ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM recs WHERE listing = 'triggers' AND rec->>'name' IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT workspace, trigger,
         props->'typeProperties'->'recurrence'->>'frequency' AS frequency,
         TRY_CAST(props->'typeProperties'->'recurrence'->>'interval' AS BIGINT) AS n,
         TRY_CAST(props->'typeProperties'->'recurrence'->>'startTime' AS TIMESTAMPTZ) AS st,
         coalesce(list_transform(from_json(props->'pipelines',
                                           '[{{"pipelineReference":{{"referenceName":"VARCHAR"}}}}]'),
                                 lambda p: p.pipelineReference.referenceName), []) AS pipelines
  FROM t WHERE (props->>'runtimeState') = 'Started'),
ok AS (SELECT * FROM s WHERE frequency IS NOT NULL AND n > 0 AND st IS NOT NULL),
fixed AS (
  SELECT workspace, trigger, pipelines,
         unnest(generate_series(st, TIMESTAMPTZ '2026-04-01 00:00:00+00',
                to_minutes(n * CASE frequency WHEN 'Minute' THEN 1 WHEN 'Hour' THEN 60
                                             WHEN 'Day' THEN 1440 WHEN 'Week' THEN 10080 END)))
           AS fire_at
  FROM ok WHERE frequency IN ('Minute', 'Hour', 'Day', 'Week')),
monthly AS (
  SELECT workspace, trigger, pipelines, st + to_months(CAST(k * n AS INTEGER)) AS fire_at
  FROM (SELECT *, unnest(generate_series(0, 1200)) AS k FROM ok WHERE frequency = 'Month')),
fires AS (SELECT * FROM fixed UNION ALL SELECT * FROM monthly)
SELECT workspace, trigger, CAST(timezone('UTC', fire_at) AS DATE) AS day, count(*) AS firings,
       any_value(pipelines) AS pipelines
FROM fires
WHERE fire_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND fire_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY 1, 2, 3
"""

_LATEST_RESOURCES = """
res AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT subscription_id, resource_group, rec->>'id' AS id, rec->>'type' AS type,
           CAST(rec->'tags' AS MAP(VARCHAR, VARCHAR)) AS tags,
           row_number() OVER (PARTITION BY rec->>'id'
                              ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM recs WHERE listing = 'resources' AND rec->>'id' IS NOT NULL) WHERE rn = 1)
"""

RESOURCES_PER_COST_CENTER = f"""
WITH {_RECORDS}, {_LATEST_RESOURCES},
kv AS (SELECT id, type, tags,
              list_min(list_filter(map_keys(tags), lambda k: lower(k) = 'costcenter')) AS cc_key,
              list_min(list_filter(map_keys(tags), lambda k: lower(k) = 'env')) AS env_key
       FROM res)
SELECT CASE WHEN cc_key IS NOT NULL THEN tags[cc_key] END AS cost_center,
       lower(CASE WHEN env_key IS NOT NULL THEN tags[env_key] END) AS env,
       type, count(*) AS resources
FROM kv GROUP BY 1, 2, 3
"""

UNCHARGEABLE_RESOURCES = f"""
WITH {_RECORDS}, {_LATEST_RESOURCES}
SELECT id, subscription_id, resource_group, type,
       CASE WHEN tags IS NULL OR cardinality(tags) = 0 THEN 'no_tags' ELSE 'no_cost_center' END
         AS reason
FROM res
WHERE tags IS NULL OR cardinality(tags) = 0
   OR NOT list_bool_or(list_transform(map_keys(tags), lambda k: lower(k) = 'costcenter'))
"""

STALE_PIPELINES = f"""
WITH {_RECORDS},
defs AS (SELECT DISTINCT workspace, rec->>'name' AS pipeline FROM recs
         WHERE listing = 'pipelines' AND rec->>'name' IS NOT NULL),
last AS (SELECT workspace, pipelineName AS pipeline, max(runStart) AS last_run_start
         FROM runs GROUP BY 1, 2)
SELECT d.workspace, d.pipeline, l.last_run_start
FROM defs d LEFT JOIN last l USING (workspace, pipeline)
WHERE l.last_run_start IS NULL
   OR l.last_run_start < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 30 DAY
"""

WORKSPACE_ACTIVITY = f"""
WITH {_RECORDS},
ws AS (SELECT DISTINCT workspace FROM usable WHERE workspace IS NOT NULL),
p AS (SELECT workspace, count(DISTINCT rec->>'name') AS pipelines FROM recs
      WHERE listing = 'pipelines' GROUP BY 1),
t AS (SELECT workspace, count(DISTINCT rec->>'name') AS started_triggers FROM recs
      WHERE listing = 'triggers' AND (rec->'properties'->>'runtimeState') = 'Started' GROUP BY 1),
r AS (SELECT workspace, count(DISTINCT rec->>'runId') AS runs FROM recs
      WHERE listing IN ('runs', 'run') GROUP BY 1),
f AS (SELECT workspace, count(*) AS failed FROM latest_runs WHERE status = 'Failed' GROUP BY 1)
SELECT workspace, coalesce(pipelines, 0) AS pipelines,
       coalesce(started_triggers, 0) AS started_triggers, coalesce(runs, 0) AS runs,
       coalesce(failed, 0) AS failed,
       CASE WHEN coalesce(runs, 0) > 0 THEN coalesce(failed, 0) / runs END AS failure_rate
FROM ws LEFT JOIN p USING (workspace) LEFT JOIN t USING (workspace)
LEFT JOIN r USING (workspace) LEFT JOIN f USING (workspace)
"""

FAILED_RUN_MESSAGE_GROUPS = f"""
WITH {_RECORDS},
f AS (SELECT *, substr(trim(regexp_replace(regexp_replace(regexp_replace(
             lower(coalesce(message, '')),
             '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}', '<id>', 'g'),
             '[0-9]+', '#', 'g'), '\\s+', ' ', 'g')), 1, 60) AS signature
      FROM latest_runs WHERE status = 'Failed')
SELECT signature, count(*) AS runs, count(DISTINCT (workspace, pipelineName)) AS pipelines,
       min(runId) AS example_run_id
FROM f GROUP BY signature
"""

PAGE_VERDICTS = """
WITH d AS (
  SELECT 'directory' AS source, page_id, status_code, body, FALSE AS bare_ok,
         max(fetched_at) OVER (PARTITION BY crawl_id, url) > fetched_at AS superseded
  FROM directory_pages),
i AS (
  SELECT 'inventory' AS source, page_id, status_code, body, listing = 'run' AS bare_ok,
         max(fetched_at) OVER (PARTITION BY url) > fetched_at AS superseded
  FROM inventory_pages),
a AS (SELECT *, json_valid(body) AND json_type(body) = 'OBJECT' AS parses FROM (
        SELECT * FROM d UNION ALL SELECT * FROM i)),
v AS (SELECT source, page_id, superseded,
             CASE WHEN status_code <> 200 THEN 'http_error'
                  WHEN NOT parses THEN 'bad_json'
                  WHEN json_type(body, '$.value') IS DISTINCT FROM 'ARRAY' AND NOT bare_ok
                    THEN 'no_value'
                  ELSE 'ok' END AS verdict,
             CASE WHEN parses AND json_type(body, '$.value') = 'ARRAY'
                    THEN CAST(json_array_length(body, '$.value') AS INTEGER)
                  WHEN parses AND bare_ok THEN 1 END AS n
      FROM a)
SELECT DISTINCT source, page_id, verdict, CASE WHEN verdict = 'ok' THEN n END AS records,
       superseded
FROM v
"""
