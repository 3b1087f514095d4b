SELECT incident_id, "timestamp" AS incident_timestamp, server_id, region, event_type, severity,
  cpu_percent, memory_percent, api_latency_ms, metadata, ingested_at,
  CAST("timestamp" AS DATE) AS incident_date, CAST(hour("timestamp") AS INTEGER) AS incident_hour,
  CASE WHEN region IS NULL THEN NULL ELSE
    coalesce(list_aggregate(list_transform(range(length(trim(region, ' '))),
      lambda i: CASE WHEN i = 0 OR NOT regexp_matches(substr(trim(region, ' '), i, 1), '^\p{L}$')
                THEN upper(substr(trim(region, ' '), i + 1, 1))
                ELSE lower(substr(trim(region, ' '), i + 1, 1)) END), 'string_agg', ''), '') END AS region_clean
FROM dedup
