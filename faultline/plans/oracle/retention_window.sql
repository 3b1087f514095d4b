SELECT incident_id, "timestamp", ingested_at FROM raw WHERE CAST("timestamp" AS DATE) >= DATE '2026-07-10' - 30
