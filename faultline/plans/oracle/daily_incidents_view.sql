SELECT event_date, region, r.region_name, event_type, severity, count(*) AS incident_count,
  avg(cpu_percent) AS avg_cpu_percent, avg(memory_percent) AS avg_memory_percent,
  avg(api_latency_ms) AS avg_api_latency_ms,
  sum(cpu_spike_count)::BIGINT AS total_cpu_spikes, sum(memory_spike_count)::BIGINT AS total_memory_spikes,
  sum(api_latency_count)::BIGINT AS total_api_latency_events, sum(auth_failure_count)::BIGINT AS total_auth_failures
FROM fact f JOIN regions r ON f.region_key = r.region_id
GROUP BY 1, 2, 3, 4, 5
