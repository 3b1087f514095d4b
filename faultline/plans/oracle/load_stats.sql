SELECT source_name, CAST(timezone('UTC', started_at) AS DATE) AS load_date, count(*) AS run_count,
  count(*) FILTER (WHERE status = 'failed') AS failed_runs, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
  avg((epoch_us(finished_at) - epoch_us(started_at)) / 1e6) AS avg_duration_seconds
FROM load_runs GROUP BY 1, 2
