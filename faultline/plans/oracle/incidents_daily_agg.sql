SELECT CAST("timestamp" AS DATE) AS date,
  CASE WHEN region IS NULL THEN NULL ELSE
    coalesce(list_aggregate(list_transform(range(length(trim(region, ' '))),
      lambda i: CASE WHEN i = 0 OR NOT regexp_matches(substr(trim(region, ' '), i, 1), '^\p{L}$')
                THEN upper(substr(trim(region, ' '), i + 1, 1))
                ELSE lower(substr(trim(region, ' '), i + 1, 1)) END), 'string_agg', ''), '') END AS region,
  event_type, count(*) AS incident_count,
  round(avg(CASE severity WHEN 'INFO' THEN 1 WHEN 'WARNING' THEN 2 WHEN 'CRITICAL' THEN 3 END)::DECIMAL(18,6), 2)::DECIMAL(10,2)
    AS avg_severity_score,
  max(cpu_percent) AS max_cpu_percent,
  TIMESTAMP '2026-06-30 23:59:59' AS created_at
FROM dedup GROUP BY 1, 2, 3
