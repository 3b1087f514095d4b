WITH m AS (
  SELECT 'raw.incidents' AS source, max(ingested_at) AS mx FROM landed_incidents
  UNION ALL SELECT 'raw.invalid_incidents', max(ingested_at) FROM rejected_incidents
)
SELECT source, mx AS max_ingested_at,
  CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(mx)) / 60e6) AS BIGINT) AS age_minutes,
  CASE WHEN mx IS NULL OR floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(mx)) / 60e6) > 120
       THEN 'warn' ELSE 'pass' END AS status
FROM m
