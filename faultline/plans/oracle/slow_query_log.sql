SELECT query_id, query_text, user_name, role_name, warehouse_name, database_name, schema_name, start_time, end_time,
  total_elapsed_time AS total_elapsed_time_ms, rows_produced, rows_scanned,
  queued_provisioning_time AS queued_provisioning_time_ms
FROM query_history
WHERE execution_status = 'SUCCESS' AND total_elapsed_time > 150000 AND NOT contains(query_text, 'QUERY_HISTORY')
