WITH c AS (
  SELECT server_id, count(*) AS incident_count FROM raw
  WHERE "timestamp" >= TIMESTAMP '2026-06-30 23:59:59' - INTERVAL 30 DAY GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, server_id ASC NULLS LAST) AS INTEGER) AS rank,
  server_id, incident_count
FROM c ORDER BY incident_count DESC, server_id ASC NULLS LAST LIMIT 10
