WITH ends AS (SELECT topic, "partition", max("offset") + 1 AS e FROM incident_messages GROUP BY 1, 2),
lat AS (
  SELECT group_id, topic, "partition", committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition" ORDER BY commit_time DESC, committed_offset DESC) AS rn
    FROM offset_commits) WHERE rn = 1
),
g AS (SELECT DISTINCT group_id, topic FROM offset_commits)
SELECT g.group_id, g.topic, count(ends."partition") AS partitions,
  coalesce(sum(ends.e - coalesce(lat.committed_offset, 0)), 0)::BIGINT AS consumer_lag
FROM g LEFT JOIN ends ON ends.topic = g.topic
  LEFT JOIN lat ON lat.group_id = g.group_id AND lat.topic = g.topic AND lat."partition" = ends."partition"
GROUP BY 1, 2
