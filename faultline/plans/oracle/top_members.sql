WITH f AS (
  SELECT event_date, r.region_name, server_id, event_type FROM fact LEFT JOIN regions r ON region_key = r.region_id
),
dates AS (SELECT DISTINCT event_date FROM f),
rg AS (SELECT event_date, region_name AS m, count(*) AS n FROM f WHERE region_name IS NOT NULL GROUP BY 1, 2),
sv AS (SELECT event_date, server_id AS m, count(*) AS n FROM f WHERE server_id IS NOT NULL GROUP BY 1, 2),
ty AS (SELECT event_date, event_type AS m, count(*) AS n FROM f WHERE event_type IS NOT NULL GROUP BY 1, 2),
rg1 AS (SELECT event_date, m FROM (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n DESC, m DESC) AS k FROM rg) WHERE k = 1),
sv1 AS (SELECT event_date, m FROM (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n DESC, m DESC) AS k FROM sv) WHERE k = 1),
ty1 AS (SELECT event_date, m FROM (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY n DESC, m DESC) AS k FROM ty) WHERE k = 1)
SELECT d.event_date, rg1.m AS top_region, sv1.m AS top_server, ty1.m AS top_event_type
FROM dates d LEFT JOIN rg1 USING (event_date) LEFT JOIN sv1 USING (event_date) LEFT JOIN ty1 USING (event_date)
