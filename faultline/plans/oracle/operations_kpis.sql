WITH j AS (
  SELECT o.o_orderpriority AS pr, l.l_quantity AS q, CASE WHEN l.l_returnflag = 'R' THEN 0 ELSE l.l_quantity END AS a,
    date_diff('day', CAST(o.o_orderdate AS DATE), CAST(l.l_shipdate AS DATE)) AS gap
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
)
SELECT pr AS order_priority, CASE WHEN sum(q) = 0 THEN 0 ELSE sum(a) / sum(q) END AS ops_efficiency,
  count(*) FILTER (WHERE gap <= 30) / count(*) AS on_time_pct, avg(abs(gap)) AS order_cycle_time_days
FROM j GROUP BY 1
