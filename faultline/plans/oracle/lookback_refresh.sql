WITH loaded AS (SELECT * FROM enriched WHERE ingested_at < TIMESTAMP '2026-06-20 10:30:00'),
d AS (SELECT max(event_date) - 4 AS s FROM loaded),
r AS (
  SELECT event_date, ingested_at FROM loaded, d WHERE event_date < d.s
  UNION ALL SELECT event_date, ingested_at FROM enriched, d WHERE event_date >= d.s
)
SELECT event_date, count(*) AS row_count, count(*) FILTER (WHERE ingested_at >= TIMESTAMP '2026-06-20 10:30:00') AS late_rows
FROM r GROUP BY 1
