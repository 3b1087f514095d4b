WITH b AS (
  SELECT date_trunc('hour', "timestamp") AS hour_bucket, count(*) AS total_incidents,
    count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents
  FROM raw GROUP BY 1
),
base AS (SELECT hour(hour_bucket) AS h, avg(total_incidents) AS m, stddev_pop(total_incidents) AS sd FROM b GROUP BY 1),
j AS (SELECT b.*, CASE WHEN base.sd = 0 THEN 0 ELSE (total_incidents - base.m) / base.sd END AS z
      FROM b JOIN base ON hour(b.hour_bucket) = base.h)
SELECT hour_bucket, total_incidents, critical_incidents, z, CASE WHEN abs(z) > 2 THEN 1 ELSE 0 END::INT AS anomaly FROM j
