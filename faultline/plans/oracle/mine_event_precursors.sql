WITH events AS (
  SELECT incident_id, event_type, "timestamp" AS t, regexp_extract(server_id, '[^-]*$') AS unit
  FROM dedup WHERE event_type IS NOT NULL AND contains(server_id, '-')
), types AS (
  SELECT event_type, count(*) AS n FROM events GROUP BY 1
), met AS (
  SELECT o.event_type AS earlier_type, e.event_type AS later_type, e.incident_id,
    bool_or(o.t < e.t) AS preceded, bool_or(o.t > e.t) AS followed
  FROM events e JOIN events o ON e.unit = o.unit
    AND abs(epoch_us(e.t) - epoch_us(o.t)) BETWEEN 5000000 AND 90000000
  GROUP BY 1, 2, 3
), counts AS (
  SELECT earlier_type, later_type, count(*) FILTER (WHERE preceded) AS p, count(*) FILTER (WHERE followed) AS f FROM met GROUP BY 1, 2
)
SELECT a.event_type AS earlier_type, b.event_type AS later_type, b.n AS later_count, coalesce(c.p, 0) AS preceded_count,
  coalesce(c.f, 0) AS followed_count, CASE WHEN c.f > 0 THEN c.p / c.f END AS lead
FROM types a CROSS JOIN types b LEFT JOIN counts c ON c.earlier_type = a.event_type AND c.later_type = b.event_type
