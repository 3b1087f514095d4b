WITH judged AS (
  SELECT *, CASE event_type WHEN 'cpu_spike' THEN cpu_percent WHEN 'memory_full' THEN memory_percent
                            WHEN 'api_latency' THEN api_latency_ms END AS metric_value
  FROM raw
), limits(event_type, warning, critical) AS (
  VALUES ('cpu_spike', 80, 95), ('memory_full', 85, 95), ('api_latency', 800, 2500)
), expected AS (
  SELECT j.*, CASE WHEN metric_value >= critical THEN 'CRITICAL' WHEN metric_value >= warning THEN 'WARNING' ELSE 'INFO' END
    AS expected_severity
  FROM judged j JOIN limits l ON j.event_type = l.event_type WHERE NOT isnan(metric_value)
)
SELECT incident_id, "timestamp", server_id, event_type, metric_value, severity, expected_severity, ingested_at
FROM expected WHERE upper(severity) IS DISTINCT FROM expected_severity
