WITH s AS (
  SELECT l.l_partkey AS pk, l.l_extendedprice * (1 - l.l_discount) AS revenue, l.l_quantity * p.p_retailprice AS cogs,
    l.l_quantity AS units
  FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey JOIN part p ON l.l_partkey = p.p_partkey
),
a AS (SELECT pk, sum(revenue) AS revenue, sum(cogs) AS cogs, sum(units) AS units FROM s GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY round(revenue, 2) DESC, pk) AS INTEGER) AS rank, pk AS partkey, p.p_name, revenue,
  CASE WHEN revenue = 0 THEN 0 ELSE (revenue - cogs) / revenue END AS gross_margin, units
FROM a JOIN part p ON p.p_partkey = a.pk ORDER BY rank LIMIT 10
