WITH months AS (
  SELECT DISTINCT o_custkey, CAST(date_trunc('month', o_orderdate) AS DATE) AS m
  FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), cohorts AS (
  SELECT o_custkey, min(m) AS cohort_month FROM months GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY 1
)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.m) AS INTEGER) AS months_since, any_value(s.n) AS cohort_customers,
  count(*) AS active_customers, count(*) / any_value(s.n) AS retention
FROM months m JOIN cohorts c ON m.o_custkey = c.o_custkey JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
