WITH critical AS (
  SELECT server_id, "timestamp" AS t, "timestamp" - lag("timestamp") OVER (PARTITION BY server_id ORDER BY "timestamp") AS since
  FROM dedup WHERE upper(severity) = 'CRITICAL' AND server_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE since IS NULL OR since >= INTERVAL 15 MINUTE)
    OVER (PARTITION BY server_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain
  FROM critical
)
SELECT server_id, min(t) AS chain_start, max(t) AS chain_end, epoch_us(max(t) - min(t)) / 1e6 AS duration_seconds,
  count(*) AS incident_count
FROM numbered GROUP BY server_id, chain
