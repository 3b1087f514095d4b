SELECT 'day' AS grain, CAST(CAST("timestamp" AS DATE) AS TIMESTAMP) AS period_start, severity, count(*) AS incident_count
FROM raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'hour', date_trunc('hour', "timestamp"), severity, count(*) FROM raw GROUP BY 1, 2, 3
