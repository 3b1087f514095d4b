WITH a AS (SELECT * FROM raw WHERE ingested_at < TIMESTAMP '2026-06-20 10:30:00'),
a_dedup AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at DESC) AS rn FROM a) WHERE rn = 1),
a_counters AS (
  SELECT server_id, hour("timestamp") AS h,
    count(*) FILTER (WHERE event_type = 'cpu_spike') AS c1, count(*) FILTER (WHERE event_type = 'memory_full') AS c2,
    count(*) FILTER (WHERE event_type = 'api_latency') AS c3, count(*) FILTER (WHERE event_type = 'auth_failure') AS c4
  FROM a_dedup WHERE severity IN ('WARNING', 'CRITICAL') GROUP BY 1, 2
),
a_fact AS (
  SELECT e.incident_id, e."timestamp", e.server_id, e.region, e.event_type, e.severity, e.ingested_at, e.region_key, e.event_date,
    coalesce(c.c1, 0)::BIGINT AS cpu_spike_count, coalesce(c.c2, 0)::BIGINT AS memory_spike_count,
    coalesce(c.c3, 0)::BIGINT AS api_latency_count, coalesce(c.c4, 0)::BIGINT AS auth_failure_count
  FROM enriched e LEFT JOIN a_counters c ON e.server_id = c.server_id AND hour(e."timestamp") = c.h
  WHERE e.ingested_at < TIMESTAMP '2026-06-20 10:30:00'
),
later AS (
  SELECT incident_id, "timestamp", server_id, region, event_type, severity, ingested_at, region_key, event_date,
    cpu_spike_count, memory_spike_count, api_latency_count, auth_failure_count
  FROM fact f
  WHERE f.ingested_at >= TIMESTAMP '2026-06-20 10:30:00'
    AND NOT EXISTS (SELECT 1 FROM a WHERE a.incident_id = f.incident_id AND a."timestamp" = f."timestamp")
)
SELECT * FROM a_fact UNION ALL SELECT * FROM later
