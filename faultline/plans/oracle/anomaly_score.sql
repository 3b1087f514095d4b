WITH dh AS (SELECT CAST("timestamp" AS DATE) AS d, hour("timestamp") AS h, count(*) AS c FROM raw GROUP BY 1, 2),
base AS (SELECT h, avg(c) AS m, stddev_pop(c) AS sd FROM dh GROUP BY 1),
latest AS (SELECT CAST("timestamp" AS DATE) AS d, hour(max("timestamp")) AS h FROM raw GROUP BY 1),
j AS (
  SELECT l.d, l.h, dh.c, b.m, b.sd, CASE WHEN b.sd = 0 THEN 0 ELSE (dh.c - b.m) / b.sd END AS z
  FROM latest l JOIN dh ON dh.d = l.d AND dh.h = l.h JOIN base b ON b.h = l.h
)
SELECT d AS event_date, h::INT AS hour, c::BIGINT AS current_count, m AS baseline_mean, sd AS baseline_std, z,
  CASE WHEN abs(z) > 2 THEN 1 ELSE 0 END::INT AS anomaly
FROM j
