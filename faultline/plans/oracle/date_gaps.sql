WITH d AS (SELECT DISTINCT CAST("timestamp" AS DATE) AS d FROM raw WHERE "timestamp" IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM d)
SELECT cal.d AS missing_date FROM cal
WHERE cal.d > (SELECT min(d) FROM d) AND cal.d < (SELECT max(d) FROM d) AND cal.d NOT IN (SELECT d FROM d)
