WITH active AS (
  SELECT query_id, warehouse_name, epoch_us(start_time) AS s, epoch_us(start_time) + total_elapsed_time * 1000 AS e
  FROM query_history WHERE warehouse_name IS NOT NULL AND total_elapsed_time > 0
), parts AS (
  SELECT warehouse_name, h, greatest(s, h * 3600000000) AS s, least(e, (h + 1) * 3600000000) AS e
  FROM active, unnest(range(s // 3600000000, (e - 1) // 3600000000 + 1)) u(h)
), instants AS (
  SELECT warehouse_name, h, s AS t FROM parts UNION SELECT warehouse_name, h, e FROM parts
), spans AS (
  SELECT *, coalesce(lead(t) OVER (PARTITION BY warehouse_name, h ORDER BY t) - t, 0) AS lasting FROM instants
), levels AS (
  SELECT i.warehouse_name, i.h, i.t, i.lasting, count(p.s) AS n
  FROM spans i LEFT JOIN parts p ON p.warehouse_name = i.warehouse_name AND p.h = i.h AND p.s <= i.t AND i.t < p.e
  GROUP BY ALL
)
SELECT warehouse_name, make_timestamptz(h * 3600000000) AS hour_start,
  (SELECT count(*) FROM parts p WHERE p.warehouse_name = levels.warehouse_name AND p.h = levels.h) AS query_count,
  max(n) AS peak_queries, coalesce(sum(lasting) FILTER (WHERE n > 0), 0) / 1e6 AS busy_seconds,
  coalesce(sum(lasting) FILTER (WHERE n > 8), 0) / 1e6 AS overload_seconds
FROM levels GROUP BY warehouse_name, h
