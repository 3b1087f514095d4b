SELECT server_id, avg(cpu_percent) AS avg_cpu_percent FROM raw
WHERE "timestamp" >= TIMESTAMP '2026-06-30 23:59:59' - INTERVAL 7 DAY GROUP BY 1
