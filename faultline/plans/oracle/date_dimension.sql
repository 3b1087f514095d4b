WITH b AS (SELECT min(CAST("timestamp" AS DATE)) AS s, max(CAST("timestamp" AS DATE)) AS e FROM raw),
d AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
  monthname(date) AS month_name, day(date)::INT AS day_of_month, dayname(date) AS weekday_name,
  weekofyear(date)::INT AS iso_week, CAST(date_trunc('week', date) AS DATE) AS week_start,
  (year(date) + CASE WHEN month(date) >= 7 THEN 1 ELSE 0 END)::INT AS fiscal_year
FROM d
