WITH d AS (SELECT CAST("timestamp" AS DATE) AS dd, severity FROM raw)
SELECT 'all' AS level, NULL::INT AS year, NULL::INT AS quarter, NULL::INT AS month, NULL::DATE AS day,
  count(*) AS total_incidents, count(*) FILTER (WHERE upper(severity) = 'CRITICAL') AS critical_incidents FROM d
UNION ALL
SELECT 'year', year(dd), NULL, NULL, NULL, count(*), count(*) FILTER (WHERE upper(severity) = 'CRITICAL')
FROM d GROUP BY year(dd)
UNION ALL
SELECT 'quarter', year(dd), quarter(dd), NULL, NULL, count(*), count(*) FILTER (WHERE upper(severity) = 'CRITICAL')
FROM d GROUP BY year(dd), quarter(dd)
UNION ALL
SELECT 'month', year(dd), quarter(dd), month(dd), NULL, count(*), count(*) FILTER (WHERE upper(severity) = 'CRITICAL')
FROM d GROUP BY year(dd), quarter(dd), month(dd)
UNION ALL
SELECT 'day', year(dd), quarter(dd), month(dd), dd, count(*), count(*) FILTER (WHERE upper(severity) = 'CRITICAL')
FROM d GROUP BY year(dd), quarter(dd), month(dd), dd
