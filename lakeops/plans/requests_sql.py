"""Reference SQL (DuckDB dialect) for the request-log jobs, over a view named
``request_history``. Each constant states what its job returns, independently of the
Spark plan, and the tests compare the two."""

# Final state of each request: its non-Running row with the latest end_time, then the
# smallest status; requests seen only as Running are left out.
_FINAL_REQUESTS = """
final AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY end_time DESC NULLS LAST, status ASC) AS rn
    FROM request_history WHERE status <> 'Running') WHERE rn = 1)
"""

_LOGIN = "lower(trim(login_name))"
_BILLABLE = "CASE WHEN data_processed_mb < 10 THEN 10 ELSE data_processed_mb END"
_TOTAL_COST = (f"CAST(coalesce(sum({_BILLABLE}), 0) * 0.00005 AS DECIMAL(38,7))")

PRICED_REQUESTS_NEWEST_FIRST = f"""
SELECT status, login_name, start_time, end_time,
       CAST(trunc(total_elapsed_time_ms / 60) AS BIGINT) AS elapsed_ms_div_60,
       data_processed_mb AS data_processed_MB,
       {_BILLABLE} AS data_pricing_MB,
       CAST(CAST(total_elapsed_time_ms AS DECIMAL(20,0)) * 0.001 AS DECIMAL(12,2)) AS duration_sec,
       CAST({_BILLABLE} * 0.00005 AS DECIMAL(19,7)) AS cost_usd,
       command AS statement, query_text AS command
FROM request_history ORDER BY start_time DESC
"""

PRICED_REQUESTS_BY_COST = PRICED_REQUESTS_NEWEST_FIRST.replace(
    "ORDER BY start_time DESC", "ORDER BY cost_usd DESC NULLS LAST, start_time DESC")

RECENT_REQUESTS_PREVIEW = f"""
SELECT request_id, status, login_name, start_time,
       CAST({_BILLABLE} * 0.00005 AS DECIMAL(19,7)) AS cost_usd
FROM request_history ORDER BY start_time DESC, request_id, status LIMIT 20
"""

LATEST_REQUEST_STATE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
              (status = 'Running'),
              CASE WHEN status = 'Running' THEN total_elapsed_time_ms IS NULL
                   ELSE end_time IS NULL END,
              CASE WHEN status <> 'Running' THEN end_time END DESC,
              CASE WHEN status <> 'Running' THEN status END,
              CASE WHEN status = 'Running' THEN total_elapsed_time_ms END DESC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS snapshot_count
  FROM request_history) WHERE rn = 1
"""

MERGED_REQUEST_HISTORY = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY
              (status = 'Running'),
              CASE WHEN status = 'Running' THEN total_elapsed_time_ms IS NULL
                   ELSE end_time IS NULL END,
              CASE WHEN status <> 'Running' THEN end_time END DESC,
              CASE WHEN status <> 'Running' THEN status END,
              CASE WHEN status = 'Running' THEN total_elapsed_time_ms END DESC) AS rn
  FROM request_history) WHERE rn = 1
"""

DAILY_LOGIN_CHARGEBACK = f"""
WITH {_FINAL_REQUESTS}
SELECT {_LOGIN} AS login, CAST(start_time AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       CAST(coalesce(sum(data_processed_mb), 0) AS BIGINT) AS processed_mb,
       CAST(coalesce(sum({_BILLABLE}), 0) AS BIGINT) AS billable_mb,
       {_TOTAL_COST} AS cost_usd
FROM final GROUP BY 1, 2
"""

COST_PER_STATEMENT_TYPE = f"""
WITH {_FINAL_REQUESTS}
SELECT command, count(*) AS requests, {_TOTAL_COST} AS cost_usd,
       avg(total_elapsed_time_ms / 1000.0) AS avg_duration_sec,
       max(total_elapsed_time_ms) AS max_elapsed_ms
FROM final GROUP BY command
"""

TOP_FIVE_REQUESTS_PER_LOGIN = f"""
WITH {_FINAL_REQUESTS}
SELECT login, CAST(rnk AS INTEGER) AS rank, request_id, cost_usd, start_time, command FROM (
  SELECT {_LOGIN} AS login, request_id, start_time, command,
         CAST({_BILLABLE} * 0.00005 AS DECIMAL(19,7)) AS cost_usd,
         row_number() OVER (PARTITION BY {_LOGIN} ORDER BY {_BILLABLE} DESC,
                            total_elapsed_time_ms DESC NULLS LAST, request_id) AS rnk
  FROM final WHERE data_processed_mb IS NOT NULL) WHERE rnk <= 5
"""

REQUEST_RULE_VIOLATIONS = """
SELECT DISTINCT request_id, status, rule FROM (
  SELECT request_id, status, 'unknown_status' AS rule FROM request_history
   WHERE status IS NULL OR status NOT IN ('Completed', 'Failed', 'Cancelled', 'Running')
  UNION ALL SELECT request_id, status, 'end_before_start' FROM request_history
   WHERE end_time < start_time
  UNION ALL SELECT request_id, status, 'missing_end' FROM request_history
   WHERE status <> 'Running' AND end_time IS NULL
  UNION ALL SELECT request_id, status, 'missing_elapsed' FROM request_history
   WHERE status <> 'Running' AND total_elapsed_time_ms IS NULL
  UNION ALL SELECT request_id, status, 'elapsed_mismatch' FROM request_history
   WHERE abs(epoch_us(end_time) - epoch_us(start_time) - total_elapsed_time_ms * 1000) > 1000000
  UNION ALL SELECT request_id, status, 'negative_value' FROM request_history
   WHERE total_elapsed_time_ms < 0 OR data_processed_mb < 0
  UNION ALL SELECT request_id, status, 'empty_text' FROM request_history
   WHERE query_text IS NULL OR regexp_replace(query_text, '\\s+', '', 'g') = '')
"""

WEEKLY_LOGIN_FAILURE_RATE = f"""
WITH {_FINAL_REQUESTS}
SELECT {_LOGIN} AS login, date_trunc('week', start_time)::DATE AS week,
       count(*) AS requests, count(*) FILTER (WHERE status = 'Failed') AS failed,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_rate
FROM final GROUP BY 1, 2
"""

_FINGERPRINT = r"""
rtrim(trim(regexp_replace(
  regexp_replace(
    regexp_replace(
      lower(regexp_replace(regexp_replace(coalesce(query_text, ''), '--[^\n]*', '', 'g'),
                           '''([^'']|'''')*''', '?', 'g')),
      '(^|[^\p{L}\p{Nd}_])\p{Nd}+', '\1?', 'g'),
    '\(\s*\?(\s*,\s*\?)*\s*\)', '(?)', 'g'),
  '\s+', ' ', 'g')), '; ')
"""

FINGERPRINT_TOTALS = f"""
WITH {_FINAL_REQUESTS}
SELECT {_FINGERPRINT} AS fingerprint, count(*) AS requests,
       CAST(coalesce(sum(total_elapsed_time_ms), 0) AS BIGINT) AS total_elapsed_ms,
       {_TOTAL_COST} AS cost_usd, min(request_id) AS example_request_id
FROM final GROUP BY 1
"""

FREQUENT_FINGERPRINTS = f"""
WITH {_FINAL_REQUESTS},
counts AS (SELECT {_FINGERPRINT} AS fingerprint, count(*) AS requests FROM final GROUP BY 1)
SELECT fingerprint, requests FROM counts
WHERE requests > 0.01 * (SELECT sum(requests) FROM counts)
"""

LOGIN_MONTH_TO_DATE_COST = f"""
WITH {_FINAL_REQUESTS},
daily AS (SELECT {_LOGIN} AS login, CAST(start_time AS DATE) AS day, {_TOTAL_COST} AS cost_usd
          FROM final GROUP BY 1, 2)
SELECT login, day, cost_usd,
       CAST(sum(cost_usd) OVER (PARTITION BY login, date_trunc('month', day) ORDER BY day)
            AS DECIMAL(38,7)) AS mtd_cost_usd
FROM daily
"""

HOURLY_LOAD_PROFILE = f"""
WITH {_FINAL_REQUESTS}
SELECT CAST(isodow(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS requests, CAST(coalesce(sum(data_processed_mb), 0) AS BIGINT) AS processed_mb,
       avg(total_elapsed_time_ms) AS avg_elapsed_ms
FROM final GROUP BY 1, 2
"""

LOGIN_COST_ANOMALIES = f"""
WITH {_FINAL_REQUESTS},
daily AS (SELECT {_LOGIN} AS login, CAST(start_time AS DATE) AS day,
                 CAST({_TOTAL_COST} AS DOUBLE) AS cost FROM final GROUP BY 1, 2),
scored AS (
  SELECT d.login, d.day, d.cost, count(b.cost) AS n, avg(b.cost) AS baseline_mean,
         stddev_pop(b.cost) AS baseline_std
  FROM daily d LEFT JOIN daily b
    ON b.login = d.login AND b.day >= d.day - 28 AND b.day < d.day
  GROUP BY 1, 2, 3)
SELECT login, day, cost AS cost_usd, baseline_mean, baseline_std,
       (cost - baseline_mean) / baseline_std AS z
FROM scored WHERE n >= 7 AND baseline_std > 0 AND (cost - baseline_mean) / baseline_std > 3
"""

LOGIN_SESSIONS = f"""
WITH {_FINAL_REQUESTS},
starts AS (
  SELECT {_LOGIN} AS login, start_time, max(coalesce(end_time, start_time)) AS vmax,
         count(*) AS n, sum({_BILLABLE}) AS billable
  FROM final GROUP BY 1, 2),
flagged AS (
  SELECT *, CASE WHEN max(vmax) OVER w IS NULL
                   OR start_time > max(vmax) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM starts
  WINDOW w AS (PARTITION BY login ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY login ORDER BY start_time
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT login, min(start_time) AS session_start, max(vmax) AS session_end,
       CAST(sum(n) AS BIGINT) AS requests,
       CAST(coalesce(sum(billable), 0) * 0.00005 AS DECIMAL(38,7)) AS cost_usd
FROM numbered GROUP BY login, session
"""

DAILY_PEAK_CONCURRENCY = f"""
WITH {_FINAL_REQUESTS},
iv AS (SELECT start_time AS s, end_time AS e FROM final
       WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time),
days AS (SELECT DISTINCT unnest(generate_series(CAST(s AS DATE),
                                                CAST(e - INTERVAL 1 MICROSECOND AS DATE),
                                                INTERVAL 1 DAY))::DATE AS day FROM iv),
cand AS (
  SELECT day, CAST(day AS TIMESTAMP) AS t FROM days
  UNION SELECT CAST(s AS DATE), s FROM iv),
counted AS (
  SELECT c.day, c.t, (SELECT count(*) FROM iv WHERE iv.s <= c.t AND c.t < iv.e) AS k FROM cand c),
peaks AS (SELECT day, max(k) AS peak FROM counted GROUP BY day HAVING max(k) > 0)
SELECT p.day, p.peak, min(c.t) AS peak_at
FROM peaks p JOIN counted c ON c.day = p.day AND c.k = p.peak GROUP BY p.day, p.peak
"""

REQUESTS_PASSING_ALL_RULES = """
SELECT * FROM request_history r
WHERE status IN ('Completed', 'Failed', 'Cancelled', 'Running')
  AND NOT coalesce(end_time < start_time, FALSE)
  AND NOT (status <> 'Running' AND end_time IS NULL)
  AND NOT (status <> 'Running' AND total_elapsed_time_ms IS NULL)
  AND NOT coalesce(abs(epoch_us(end_time) - epoch_us(start_time)
                       - total_elapsed_time_ms * 1000) > 1000000, FALSE)
  AND NOT coalesce(total_elapsed_time_ms < 0 OR data_processed_mb < 0, FALSE)
  AND NOT (query_text IS NULL OR regexp_replace(query_text, '\\s+', '', 'g') = '')
"""
