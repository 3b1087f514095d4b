WITH cal AS (SELECT CAST(unnest(generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS d),
daily AS (SELECT event_date, count(*) AS n FROM fact GROUP BY 1)
SELECT cal.d AS event_date, coalesce(c.n, 0)::BIGINT AS current_count, coalesce(p.n, 0)::BIGINT AS previous_count,
  CASE WHEN coalesce(p.n, 0) = 0 THEN NULL ELSE (coalesce(c.n, 0) - p.n) / p.n END AS growth_pct
FROM cal LEFT JOIN daily c ON c.event_date = cal.d LEFT JOIN daily p ON p.event_date = cal.d - 30
