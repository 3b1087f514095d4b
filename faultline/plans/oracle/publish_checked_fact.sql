WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at DESC) AS load_rank FROM enriched
), checked AS (
  SELECT *, list_filter([
    CASE WHEN load_rank > 1 THEN 'incident_id_no_duplicates_no_nulls' END,
    CASE WHEN severity IS NULL OR severity NOT IN ('INFO', 'WARNING', 'CRITICAL') THEN 'severity_allowed_values' END,
    CASE WHEN region_key IS NULL THEN 'region_allowed_values' END,
    CASE WHEN isnan(cpu_percent) OR cpu_percent < 0 OR cpu_percent > 100 THEN 'cpu_values_between_0_and_100' END
  ], lambda c: c IS NOT NULL) AS failed_checks
  FROM ranked
)
SELECT incident_id, "timestamp", server_id, region, severity, cpu_percent, ingested_at, failed_checks
FROM checked WHERE len(failed_checks) > 0
