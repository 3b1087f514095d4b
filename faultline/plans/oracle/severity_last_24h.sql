SELECT severity, count(*) AS incident_count FROM raw
WHERE "timestamp" >= TIMESTAMP '2026-06-30 23:59:59' - INTERVAL 24 HOUR GROUP BY 1
