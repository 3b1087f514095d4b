WITH c AS (
  SELECT 'daily_row_count_gt_1m' AS name,
    (SELECT count(*) FROM (SELECT event_date FROM fact GROUP BY 1 HAVING count(*) <= 1000000)) AS failed_count
  UNION ALL SELECT 'incident_id_no_duplicates_no_nulls',
    (SELECT count(*) FROM fact WHERE incident_id IS NULL)
    + (SELECT count(*) FROM (SELECT incident_id FROM fact GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'timestamp_last_48_hours_only',
    (SELECT count(*) FROM fact WHERE event_date < CAST(TIMESTAMP '2026-06-30 23:59:59' - INTERVAL 48 HOUR AS DATE)
       OR event_date > DATE '2026-06-30')
  UNION ALL SELECT 'severity_allowed_values',
    (SELECT count(*) FROM fact WHERE severity IS NULL OR severity NOT IN ('INFO', 'WARNING', 'CRITICAL'))
  UNION ALL SELECT 'region_allowed_values',
    (SELECT count(*) FROM fact WHERE region_key IS NULL OR region_key NOT IN (1, 2, 3))
  UNION ALL SELECT 'cpu_values_between_0_and_100',
    (SELECT count(*) FROM fact WHERE cpu_percent IS NOT NULL AND NOT (cpu_percent BETWEEN 0 AND 100))
  UNION ALL SELECT 'api_latency_99th_percentile_0_to_5000ms',
    (SELECT CASE WHEN quantile_cont(api_latency_ms, 0.99) IS NOT NULL
                  AND NOT (quantile_cont(api_latency_ms, 0.99) BETWEEN 0 AND 5000) THEN 1 ELSE 0 END FROM fact)
  UNION ALL SELECT 'no_rows_with_all_metrics_null',
    (SELECT count(*) FROM fact WHERE cpu_percent IS NULL AND memory_percent IS NULL AND api_latency_ms IS NULL
       AND cpu_spike_count IS NULL AND memory_spike_count IS NULL AND api_latency_count IS NULL AND auth_failure_count IS NULL)
)
SELECT name, failed_count::BIGINT AS failed_count, failed_count = 0 AS success,
  TIMESTAMP '2026-06-30 23:59:59' AS evaluated_at FROM c
