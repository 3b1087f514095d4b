WITH pieces AS (
  SELECT *, regexp_extract_all(query_text,
    '(?s)--[^\n]*|/\*.*?(?:\*/|\z)|''(?:[^'']|'''')*(?:''|\z)|[\pL\p{Nd}_.]+|[^-/''\pL\p{Nd}_.]+|.') AS piece
  FROM query_history
), patterns AS (
  SELECT *, regexp_replace(trim(regexp_replace(lower(array_to_string(list_transform(piece, lambda p:
    CASE WHEN starts_with(p, '--') OR starts_with(p, '/*') THEN ' ' WHEN regexp_matches(p, '^[''\p{Nd}]') THEN '?' ELSE p END), '')),
    '\s+', ' ', 'g')), '\?( ?, ?\?)+', '?', 'g') AS pattern
  FROM pieces
)
SELECT pattern, count(*) AS query_count, count(*) FILTER (WHERE execution_status = 'FAIL') AS failed_count,
  sum(total_elapsed_time) / 1000 AS total_seconds,
  avg(total_elapsed_time / 1000) FILTER (WHERE start_time >= TIMESTAMPTZ '2026-06-24 00:00:00+00') AS recent_mean_seconds,
  avg(total_elapsed_time / 1000) FILTER (WHERE start_time < TIMESTAMPTZ '2026-06-24 00:00:00+00') AS earlier_mean_seconds
FROM patterns GROUP BY pattern
