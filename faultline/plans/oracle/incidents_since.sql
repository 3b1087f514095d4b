SELECT e.event_date, e.server_id, s.server_name, e.event_type, e.severity, e.cpu_percent, e.memory_percent, e.api_latency_ms
FROM enriched e JOIN servers s ON e.server_id = s.server_id WHERE e.event_date >= DATE '2026-06-01'
