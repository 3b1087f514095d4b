WITH l AS (
  SELECT target_table, max(CAST(timezone('UTC', finished_at) AS DATE)) AS d FROM load_runs WHERE status = 'success' GROUP BY 1
),
t AS (
  SELECT 'raw.incidents' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT incident_id) AS issue_count
  FROM landed_incidents
  UNION ALL SELECT 'raw.invalid_incidents', count(*), count(*) FROM rejected_incidents
)
SELECT t.table_name, t.row_count, t.issue_count::BIGINT AS issue_count,
  CASE WHEN t.row_count = 0 THEN 0 ELSE t.issue_count / t.row_count END AS issue_rate,
  CASE WHEN t.row_count = 0 THEN 0 ELSE t.issue_count / t.row_count END > 0.05 AS flagged,
  CAST(date_diff('day', l.d, DATE '2026-07-03') AS INTEGER) AS days_since_load
FROM t LEFT JOIN l ON l.target_table = t.table_name
