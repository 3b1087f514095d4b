WITH rows_ AS (SELECT * FROM enriched WHERE event_date >= DATE '2026-06-24' AND server_id IS NOT NULL),
cpu AS (SELECT server_id, avg(cpu_percent) AS avg_cpu_percent FROM rows_ GROUP BY 1),
pairs AS (SELECT DISTINCT server_id, region_key FROM rows_ WHERE region_key IS NOT NULL)
SELECT DISTINCT r.region_name, c.avg_cpu_percent
FROM pairs p JOIN regions r ON p.region_key = r.region_id JOIN cpu c ON p.server_id = c.server_id
