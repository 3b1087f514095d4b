WITH inv AS (
  SELECT l.l_partkey, CAST(date_trunc('month', l.l_shipdate) AS DATE) AS m,
    (CAST(round(sum(l.l_quantity)) AS BIGINT) % 10) * any_value(p.p_retailprice) AS v
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY 1, 2
),
a AS (SELECT v, date_diff('day', m, (SELECT max(CAST(l_shipdate AS DATE)) FROM lineitem)) AS age FROM inv)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '90+' END AS age_bucket,
  count(*) AS inventory_rows, sum(v) AS inventory_value
FROM a WHERE age >= 0 GROUP BY 1
