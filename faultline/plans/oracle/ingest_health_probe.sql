WITH w AS (
  SELECT count(*) AS c, avg(epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS lat
  FROM landed_incidents WHERE ingested_at >= TIMESTAMP '2026-06-30 12:00:00' - INTERVAL 5 MINUTE
),
ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM incident_messages GROUP BY 1, 2),
lat AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits) WHERE rn = 1
),
lag AS (
  SELECT sum(ends.e - coalesce(lat.committed_offset, 0))::BIGINT AS l
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits WHERE group_id = 'incident-consumer' AND topic = 'raw_incidents') g
  JOIN ends ON ends.topic = g.topic
  LEFT JOIN lat ON lat.group_id = g.group_id AND lat.topic = g.topic AND lat."partition" = ends."partition"
)
SELECT TIMESTAMP '2026-06-30 12:00:00' AS validation_timestamp, w.c AS count_5m, lag.l AS consumer_lag,
  w.lat AS average_latency_seconds, coalesce(lag.l > 100000, false) AS lag_exceeded
FROM w, lag
