WITH r AS (
  SELECT warehouse_name, CAST(timezone('UTC', start_time) AS DATE) AS d, credits_used, end_time,
    sum(credits_used) OVER (PARTITION BY warehouse_name, CAST(timezone('UTC', start_time) AS DATE) ORDER BY start_time
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM warehouse_metering
)
SELECT warehouse_name, d AS usage_date, sum(credits_used) AS credits,
  min(end_time) FILTER (WHERE run >= 80) AS reached_80_at, min(end_time) FILTER (WHERE run >= 100) AS reached_100_at,
  sum(credits_used) >= 100 AS quota_exceeded
FROM r GROUP BY 1, 2
