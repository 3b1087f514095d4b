WITH inv AS (
  SELECT l.l_partkey, date_trunc('month', l.l_shipdate) AS m, CAST(round(sum(l.l_quantity)) AS BIGINT) % 10 AS on_hand,
    any_value(p.p_retailprice) AS price
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY 1, 2
)
SELECT year(m)::INT AS year, count(*) AS inventory_rows, sum(on_hand * price) AS inventory_value,
  count(*) FILTER (WHERE on_hand = 0) / count(*) AS stockout_rate
FROM inv GROUP BY 1
