WITH used AS (
  SELECT m.warehouse_name, m.start_time, m.credits_used, q.user_name, q.query_id,
    least(epoch_us(m.end_time), epoch_us(q.start_time) + q.total_elapsed_time * 1000)
      - greatest(epoch_us(m.start_time), epoch_us(q.start_time)) AS us
  FROM warehouse_metering m JOIN query_history q ON m.warehouse_name = q.warehouse_name AND q.total_elapsed_time > 0
    AND q.start_time < m.end_time AND epoch_us(q.start_time) + q.total_elapsed_time * 1000 > epoch_us(m.start_time)
), shares AS (
  SELECT *, credits_used * us / sum(us) OVER (PARTITION BY warehouse_name, start_time) AS share FROM used
)
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS usage_date, warehouse_name, user_name, false AS idle,
  sum(share) AS credits, count(DISTINCT query_id) AS query_count
FROM shares GROUP BY 1, 2, 3
UNION ALL
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE), warehouse_name, NULL, true, sum(credits_used), 0
FROM warehouse_metering m
WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.warehouse_name = m.warehouse_name AND u.start_time = m.start_time)
GROUP BY 1, 2
