raw AS (SELECT * FROM landed_incidents),
regions AS (
  SELECT * FROM (VALUES (1::BIGINT, 'Bangalore', 'Asia/Kolkata'),
                        (2::BIGINT, 'Singapore', 'Asia/Singapore'),
                        (3::BIGINT, 'Tokyo', 'Asia/Tokyo')) t(region_id, region_name, timezone)
),
enriched AS (
  SELECT *,
    CASE upper(substr(trim(region, ' '), 1, 1)) || lower(substr(trim(region, ' '), 2))
      WHEN 'Bangalore' THEN 1 WHEN 'Singapore' THEN 2 WHEN 'Tokyo' THEN 3 END::BIGINT AS region_key,
    CAST("timestamp" AS DATE) AS event_date
  FROM raw
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at DESC) AS rn FROM raw
  ) WHERE rn = 1
),
counters AS (
  SELECT server_id, CAST(hour("timestamp") AS INTEGER) AS incident_hour,
    CAST(count(*) FILTER (WHERE event_type = 'cpu_spike') AS BIGINT) AS cpu_spike_count,
    CAST(count(*) FILTER (WHERE event_type = 'memory_full') AS BIGINT) AS memory_spike_count,
    CAST(count(*) FILTER (WHERE event_type = 'api_latency') AS BIGINT) AS api_latency_count,
    CAST(count(*) FILTER (WHERE event_type = 'auth_failure') AS BIGINT) AS auth_failure_count,
    max(ingested_at) AS last_ingested_at
  FROM dedup WHERE severity IN ('WARNING', 'CRITICAL')
  GROUP BY 1, 2
),
fact AS (
  SELECT e.*,
    coalesce(c.cpu_spike_count, 0)::BIGINT AS cpu_spike_count,
    coalesce(c.memory_spike_count, 0)::BIGINT AS memory_spike_count,
    coalesce(c.api_latency_count, 0)::BIGINT AS api_latency_count,
    coalesce(c.auth_failure_count, 0)::BIGINT AS auth_failure_count
  FROM enriched e LEFT JOIN counters c
    ON e.server_id = c.server_id AND hour(e."timestamp") = c.incident_hour
),
hourly AS (
  SELECT server_id, date_trunc('hour', "timestamp") AS hour_bucket, count(*) AS event_count,
    avg(cpu_percent) AS avg_cpu_percent, avg(memory_percent) AS avg_memory_percent,
    avg(api_latency_ms) AS avg_api_latency_ms,
    count(*) FILTER (WHERE severity = 'INFO') AS info_count,
    count(*) FILTER (WHERE severity = 'WARNING') AS warning_count,
    count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_count
  FROM raw GROUP BY 1, 2
),
servers AS (
  SELECT server_id, min("timestamp") AS first_seen_at, max("timestamp") AS last_seen_at,
    server_id AS server_name
  FROM raw GROUP BY 1
),
