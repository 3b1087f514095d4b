WITH d AS (SELECT region_key, event_date, count(*) AS y FROM fact GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY region_key ORDER BY event_date DESC) AS rn FROM d),
s AS (
  SELECT region_key, y::DOUBLE AS y, dense_rank() OVER (PARTITION BY region_key ORDER BY y)::DOUBLE AS x,
    (event_date - DATE '1970-01-01')::DOUBLE AS dx
  FROM r WHERE rn <= 7
)
SELECT region_key, count(*)::INT AS days_used, CASE WHEN var_pop(x) = 0 THEN 0 ELSE regr_slope(y, x) END AS trend_literal,
  CASE WHEN var_pop(dx) = 0 THEN 0 ELSE regr_slope(y, dx) END AS trend_by_date
FROM s GROUP BY 1
