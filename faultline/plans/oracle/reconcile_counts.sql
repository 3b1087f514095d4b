WITH s AS (SELECT count(*)::DOUBLE AS r, coalesce(sum(cpu_percent), 0) AS c, count(DISTINCT server_id)::DOUBLE AS d FROM raw),
t AS (SELECT count(*)::DOUBLE AS r, coalesce(sum(cpu_percent), 0) AS c, count(DISTINCT server_id)::DOUBLE AS d FROM dedup),
m AS (
  SELECT 'row_count' AS metric, s.r AS source_value, t.r AS target_value, 0.005 AS tol, t.r AS tr FROM s, t
  UNION ALL SELECT 'sum_cpu_percent', s.c, t.c, 0.001, t.r FROM s, t
  UNION ALL SELECT 'distinct_servers', s.d, t.d, 0.0, t.r FROM s, t
),
x AS (
  SELECT *, CASE WHEN source_value = 0 AND target_value = 0 THEN 0.0 WHEN source_value = 0 THEN 1.0
    ELSE abs(target_value - source_value) / abs(source_value) END AS relative_diff FROM m
)
SELECT metric, source_value, target_value, relative_diff, relative_diff <= tol AND tr > 0 AS passed FROM x
