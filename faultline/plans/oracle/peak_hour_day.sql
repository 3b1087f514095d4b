WITH h AS (SELECT region_key, hour("timestamp") AS h, count(*) AS n FROM fact GROUP BY 1, 2),
d AS (SELECT region_key, dayname(event_date) AS dn, count(*) AS n FROM fact GROUP BY region_key, event_date),
h1 AS (SELECT region_key, h FROM (SELECT *, row_number() OVER (PARTITION BY region_key ORDER BY n DESC, h DESC) AS k FROM h) WHERE k = 1),
d1 AS (SELECT region_key, dn FROM (SELECT *, row_number() OVER (PARTITION BY region_key ORDER BY n DESC, dn DESC) AS k FROM d) WHERE k = 1)
SELECT h1.region_key, h1.h::INT AS peak_hour, d1.dn AS peak_day
FROM h1 JOIN d1 ON h1.region_key IS NOT DISTINCT FROM d1.region_key
