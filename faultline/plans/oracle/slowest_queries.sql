SELECT query_id, query_text, total_elapsed_time / 1000 AS elapsed_time_seconds, rows_scanned, rows_produced,
  queued_provisioning_time / 1000 AS queued_provisioning_time_seconds, warehouse_name, database_name, schema_name
FROM query_history
WHERE start_time >= TIMESTAMPTZ '2026-06-30 23:59:59+00' - INTERVAL 24 HOUR
  AND NOT contains(query_text, 'QUERY_HISTORY') AND NOT contains(query_text, 'ACCOUNT_USAGE')
ORDER BY total_elapsed_time DESC, query_id LIMIT 100
