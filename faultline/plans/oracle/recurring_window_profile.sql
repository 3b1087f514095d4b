WITH c AS (
  SELECT CAST((hour("timestamp") * 60 + minute("timestamp")) // 15 AS INTEGER) AS slot, event_type, count(*) AS slot_count
  FROM dedup GROUP BY 1, 2
)
SELECT slot, event_type, slot_count, slot_count / sum(slot_count) OVER (PARTITION BY slot) AS slot_share,
  sum(slot_count) OVER (PARTITION BY event_type) / sum(slot_count) OVER () AS overall_share,
  (slot_count / sum(slot_count) OVER (PARTITION BY slot))
    / (sum(slot_count) OVER (PARTITION BY event_type) / sum(slot_count) OVER ()) AS lift
FROM c
