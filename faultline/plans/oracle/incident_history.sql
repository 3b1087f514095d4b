SELECT CAST("timestamp" AS DATE) AS event_date, severity, event_type, count(*) AS incident_count
FROM raw WHERE server_id = 'API-017' AND CAST("timestamp" AS DATE) >= DATE '2026-06-30' - 7
GROUP BY 1, 2, 3
