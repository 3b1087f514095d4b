WITH RECURSIVE critical AS (
  SELECT incident_id, "timestamp" AS t, server_id, event_type,
    CASE WHEN contains(server_id, '-') THEN regexp_extract(server_id, '[^-]*$') END AS unit,
    CASE WHEN json_valid(metadata) AND json_type(metadata, '$.database') = 'VARCHAR' THEN json_extract_string(metadata, '$.database') END AS db
  FROM dedup WHERE upper(severity) = 'CRITICAL'
), links AS (
  SELECT a.incident_id AS a, b.incident_id AS b FROM critical a JOIN critical b
    ON a.unit = b.unit AND b.t BETWEEN a.t - INTERVAL 90 SECOND AND a.t + INTERVAL 90 SECOND
  UNION
  SELECT a.incident_id, b.incident_id FROM critical a JOIN critical b
    ON a.db = b.db AND b.t BETWEEN a.t - INTERVAL 90 SECOND AND a.t + INTERVAL 90 SECOND
), reached AS (
  SELECT incident_id, incident_id AS other FROM critical
  UNION
  SELECT r.incident_id, l.b FROM reached r JOIN links l ON l.a = r.other
), grouped AS (
  SELECT incident_id, min(other) AS outage_id FROM reached GROUP BY 1
)
SELECT outage_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS incident_count, count(DISTINCT server_id) AS server_count,
  coalesce(list_sort(list(DISTINCT event_type) FILTER (WHERE event_type IS NOT NULL)), []) AS event_types
FROM critical JOIN grouped USING (incident_id) GROUP BY outage_id
