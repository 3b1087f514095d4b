WITH named AS (
  SELECT DISTINCT question_id, replied_at, model, unnest(regexp_extract_all(reply, '(APP|DB|AUTH|API)-[0-9]+')) AS server_id FROM model_replies
), cleaned AS (
  SELECT raw.*, upper(substr(trim(region, ' '), 1, 1)) || lower(substr(trim(region, ' '), 2)) AS region_clean FROM raw
), counted AS (
  SELECT n.*, (SELECT count(DISTINCT c.incident_id) FROM cleaned c
    WHERE c.server_id = n.server_id AND c."timestamp" <= q.asked_at AT TIME ZONE 'UTC' AND c."timestamp" >= q.asked_at AT TIME ZONE 'UTC' - INTERVAL 7 DAY
      AND (q.event_type IS NULL OR q.event_type = c.event_type) AND (q.region IS NULL OR q.region = c.region_clean)) AS incident_count
  FROM named n JOIN questions q USING (question_id)
)
SELECT question_id, replied_at, model, server_id, incident_count,
  CASE WHEN incident_count > 0 THEN 'supported' WHEN server_id IN (SELECT server_id FROM raw WHERE server_id IS NOT NULL) THEN 'unrelated' ELSE 'unknown' END AS verdict
FROM counted
