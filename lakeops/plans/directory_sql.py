"""Reference SQL (DuckDB dialect) for the directory jobs, over views named
``directory_pages``, ``license_detail_pages`` and ``request_history``."""

from lakeops.operators.directory import EXTRA_USER_FIELDS, REQUESTED_USER_FIELDS

# Usable fetch of each (crawl, url): status 200 and a body that is a JSON object; the
# latest such fetch. Records of their value arrays with their 0-based position.
_USABLE_RECORDS = """
usable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_id, url ORDER BY fetched_at DESC) AS rn
    FROM directory_pages
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') WHERE rn = 1),
recs AS (
  SELECT tenant_id, crawl_id, page_id, fetched_at,
         unnest(from_json(body->'value', '["JSON"]')) AS rec,
         unnest(generate_series(0, CAST(json_array_length(body->'value') AS BIGINT) - 1)) AS pos
  FROM usable WHERE json_type(body, '$.value') = 'ARRAY'),
latest_crawl AS (
  SELECT tenant_id, arg_max(crawl_id, (fetched_at, crawl_id)) AS crawl_id
  FROM directory_pages GROUP BY tenant_id),
latest_recs AS (SELECT r.* FROM recs r JOIN latest_crawl USING (tenant_id, crawl_id)),
latest_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, rec->>'id' AS user_id,
           row_number() OVER (PARTITION BY tenant_id, rec->>'id'
                              ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM latest_recs WHERE rec->>'id' IS NOT NULL) WHERE rn = 1)
"""

_LICENSES = """unnest(from_json(rec->'assignedLicenses',
                              '[{"skuId":"VARCHAR","disabledPlans":["VARCHAR"]}]'))"""

LICENSE_SEATS_PER_TENANT = f"""
WITH {_USABLE_RECORDS},
held AS (SELECT tenant_id, rec->>'id' AS user_id, {_LICENSES} AS lic FROM latest_recs)
SELECT tenant_id, lower(lic.skuId) AS sku_id, count(DISTINCT user_id) AS users,
       count(DISTINCT CASE WHEN len(lic.disabledPlans) > 0 THEN user_id END) AS with_disabled_plans
FROM held WHERE lic.skuId IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
"""

LICENSED_USERS_PER_DEPARTMENT = f"""
WITH {_USABLE_RECORDS},
held AS (SELECT tenant_id, rec->>'department' AS department, user_id, {_LICENSES} AS lic
         FROM latest_users)
SELECT tenant_id, department, lower(lic.skuId) AS sku_id, count(DISTINCT user_id) AS users
FROM held WHERE lic.skuId IS NOT NULL GROUP BY 1, 2, 3
"""

UNLICENSED_USERS = f"""
WITH {_USABLE_RECORDS}
SELECT tenant_id, user_id AS id, rec->>'userPrincipalName' AS userPrincipalName,
       rec->>'userType' AS userType,
       CASE WHEN json_type(rec, '$.assignedLicenses') IS NULL THEN 'absent'
            WHEN json_type(rec, '$.assignedLicenses') = 'NULL' THEN 'null'
            WHEN json_array_length(rec->'assignedLicenses') = 0 THEN 'empty' END AS reason
FROM latest_users
WHERE json_type(rec, '$.assignedLicenses') IS NULL
   OR json_type(rec, '$.assignedLicenses') = 'NULL'
   OR (json_type(rec, '$.assignedLicenses') = 'ARRAY'
       AND json_array_length(rec->'assignedLicenses') = 0)
"""

GROUP_MEMBERS_PER_TENANT = f"""
WITH {_USABLE_RECORDS},
m AS (SELECT tenant_id, rec->>'id' AS user_id,
             unnest(from_json(rec->'memberOf', '[{{"id":"VARCHAR","displayName":"VARCHAR"}}]')) AS g
      FROM latest_recs)
SELECT tenant_id, g.id AS group_id, min(g.displayName) AS display_name,
       count(DISTINCT user_id) AS members
FROM m WHERE g.id IS NOT NULL GROUP BY 1, 2
"""

LICENSE_CHANGES_BETWEEN_CRAWLS = f"""
WITH {_USABLE_RECORDS},
crawls AS (
  SELECT tenant_id, crawl_id,
         row_number() OVER (PARTITION BY tenant_id ORDER BY min(fetched_at), crawl_id) AS n
  FROM directory_pages GROUP BY 1, 2),
h AS (
  SELECT DISTINCT tenant_id, crawl_id, user_id, lower(lic.skuId) AS sku_id FROM (
    SELECT tenant_id, crawl_id, rec->>'id' AS user_id, {_LICENSES} AS lic FROM recs)
  WHERE lic.skuId IS NOT NULL AND user_id IS NOT NULL),
hn AS (SELECT h.*, c.n FROM h JOIN crawls c USING (tenant_id, crawl_id)),
pairs AS (SELECT a.tenant_id, a.crawl_id AS prev_crawl, b.crawl_id AS crawl_id, b.n
          FROM crawls a JOIN crawls b ON a.tenant_id = b.tenant_id AND b.n = a.n + 1)
SELECT p.tenant_id, p.crawl_id, x.user_id, x.sku_id, 'added' AS change
FROM pairs p JOIN hn x ON x.tenant_id = p.tenant_id AND x.crawl_id = p.crawl_id
WHERE NOT EXISTS (SELECT 1 FROM hn y WHERE y.tenant_id = p.tenant_id AND y.crawl_id = p.prev_crawl
                  AND y.user_id = x.user_id AND y.sku_id = x.sku_id)
UNION ALL
SELECT p.tenant_id, p.crawl_id, x.user_id, x.sku_id, 'removed'
FROM pairs p JOIN hn x ON x.tenant_id = p.tenant_id AND x.crawl_id = p.prev_crawl
WHERE NOT EXISTS (SELECT 1 FROM hn y WHERE y.tenant_id = p.tenant_id AND y.crawl_id = p.crawl_id
                  AND y.user_id = x.user_id AND y.sku_id = x.sku_id)
"""

SERVICE_PLAN_STATUS_PER_SKU = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY fetched_at DESC) AS rn
    FROM license_detail_pages) WHERE rn = 1),
ok AS (SELECT * FROM latest WHERE status_code = 200 AND json_valid(body)
       AND json_type(body) = 'OBJECT' AND json_type(body, '$.value') = 'ARRAY'),
lic AS (SELECT user_id, unnest(from_json(body->'value', '["JSON"]')) AS l FROM ok),
sp AS (SELECT user_id, l->>'skuId' AS skuId,
              unnest(from_json(l->'servicePlans',
                     '[{"servicePlanName":"VARCHAR","provisioningStatus":"VARCHAR"}]')) AS p
       FROM lic)
SELECT skuId, p.servicePlanName AS servicePlanName, p.provisioningStatus AS provisioningStatus,
       count(DISTINCT user_id) AS users
FROM sp GROUP BY 1, 2, 3
"""

MONTHLY_COST_PER_DEPARTMENT = """
WITH final AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY end_time DESC NULLS LAST, status ASC) AS rn
    FROM request_history WHERE status <> 'Running') WHERE rn = 1),
ok AS (SELECT * FROM directory_pages
       WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
         AND json_type(body, '$.value') = 'ARRAY'),
recs AS (SELECT page_id, fetched_at, unnest(from_json(body->'value', '["JSON"]')) AS rec,
                unnest(generate_series(0, CAST(json_array_length(body->'value') AS BIGINT) - 1)) AS pos
         FROM ok),
users AS (
  SELECT upn, department FROM (
    SELECT lower(trim(rec->>'userPrincipalName')) AS upn, rec->>'department' AS department,
           row_number() OVER (PARTITION BY lower(trim(rec->>'userPrincipalName'))
                              ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM recs WHERE rec->>'userPrincipalName' IS NOT NULL) WHERE rn = 1)
SELECT strftime(start_time, '%Y-%m') AS month, coalesce(u.department, '(unknown)') AS department,
       count(*) AS requests,
       CAST(coalesce(sum(CASE WHEN data_processed_mb < 10 THEN 10 ELSE data_processed_mb END), 0)
            * 0.00005 AS DECIMAL(38,7)) AS cost_usd
FROM final f LEFT JOIN users u ON u.upn = lower(trim(f.login_name))
GROUP BY 1, 2
"""

USER_VERSIONS = f"""
WITH {_USABLE_RECORDS},
crawls AS (
  SELECT tenant_id, crawl_id, min(fetched_at) AS crawl_time,
         row_number() OVER (PARTITION BY tenant_id ORDER BY min(fetched_at), crawl_id) AS n
  FROM directory_pages GROUP BY 1, 2),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT tenant_id, crawl_id, rec->>'id' AS user_id,
           rec->>'displayName' AS displayName, rec->>'department' AS department,
           rec->>'jobTitle' AS jobTitle, rec->>'userPrincipalName' AS userPrincipalName,
           rec->>'userType' AS userType, rec->>'country' AS country,
           row_number() OVER (PARTITION BY tenant_id, crawl_id, rec->>'id'
                              ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS rn
    FROM recs WHERE rec->>'id' IS NOT NULL) WHERE rn = 1),
s AS (SELECT snap.*, c.n, c.crawl_time FROM snap JOIN crawls c USING (tenant_id, crawl_id)),
flagged AS (
  SELECT *, CASE WHEN lag(n) OVER w IS NULL OR lag(n) OVER w <> n - 1
                   OR lag(displayName) OVER w IS DISTINCT FROM displayName
                   OR lag(department) OVER w IS DISTINCT FROM department
                   OR lag(jobTitle) OVER w IS DISTINCT FROM jobTitle
                   OR lag(userPrincipalName) OVER w IS DISTINCT FROM userPrincipalName
                   OR lag(userType) OVER w IS DISTINCT FROM userType
                   OR lag(country) OVER w IS DISTINCT FROM country THEN 1 ELSE 0 END AS opens
  FROM s WINDOW w AS (PARTITION BY tenant_id, user_id ORDER BY n)),
v AS (SELECT *, sum(opens) OVER (PARTITION BY tenant_id, user_id ORDER BY n
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
      FROM flagged),
g AS (SELECT tenant_id, user_id, version, min(n) AS n0, max(n) AS n1 FROM v GROUP BY 1, 2, 3)
SELECT g.user_id, CAST(g.version AS INTEGER) AS version, v.crawl_time AS valid_from,
       c.crawl_time AS valid_to, c.crawl_time IS NULL AS is_current,
       v.displayName, v.department, v.jobTitle, v.userPrincipalName, v.userType, v.country
FROM g JOIN v ON v.tenant_id = g.tenant_id AND v.user_id = g.user_id AND v.n = g.n0
LEFT JOIN crawls c ON c.tenant_id = g.tenant_id AND c.n = g.n1 + 1
"""

_EXPORT_FIELDS = list(REQUESTED_USER_FIELDS + EXTRA_USER_FIELDS)
_ARRAYS = {"assignedLicenses", "memberOf", "licenseDetails"}

LATEST_CRAWL_USER_EXPORT = """
WITH c AS (SELECT arg_max(crawl_id, (fetched_at, crawl_id)) AS crawl_id FROM directory_pages),
u AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn
    FROM directory_pages p JOIN c USING (crawl_id)
    WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') WHERE rn = 1),
r AS (SELECT unnest(from_json(body->'value', '["JSON"]')) AS rec FROM u
      WHERE json_type(body, '$.value') = 'ARRAY')
SELECT """ + ",\n       ".join(
    (f"CASE WHEN json_type(rec, '$.{f}') IN ('NULL') OR json_type(rec, '$.{f}') IS NULL "
     f"THEN NULL ELSE CAST(rec->'{f}' AS VARCHAR) END AS {f}") if f in _ARRAYS
    else f"rec->>'{f}' AS {f}" for f in _EXPORT_FIELDS) + "\nFROM r\n"
