SELECT query_id, warehouse_name, execution_status, start_time, total_elapsed_time / 1000 AS total_elapsed_seconds,
  compilation_time / 1000 AS compilation_seconds, execution_time / 1000 AS execution_seconds,
  queued_provisioning_time / 1000 AS queued_provisioning_seconds, queued_repair_time / 1000 AS queued_repair_seconds,
  queued_overload_time / 1000 AS queued_overload_seconds, transaction_blocked_time / 1000 AS transaction_blocked_seconds
FROM query_history
WHERE execution_status = 'SUCCESS' AND start_time >= TIMESTAMPTZ '2026-06-30 23:59:59+00' - INTERVAL 24 HOUR
ORDER BY total_elapsed_time DESC, query_id LIMIT 100
