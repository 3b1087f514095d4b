WITH inv AS (
  SELECT CAST(ingested_at AS DATE) AS issue_date,
    CASE WHEN starts_with(e, 'missing required fields') THEN 'Missing' ELSE 'Invalid' END AS category
  FROM (SELECT ingested_at, unnest(CAST(json_extract(metadata, '$.validation_errors') AS VARCHAR[])) AS e
        FROM rejected_incidents)
),
ranked AS (
  SELECT CAST(ingested_at AS DATE) AS issue_date,
    row_number() OVER (PARTITION BY incident_id ORDER BY ingested_at) AS rn
  FROM landed_incidents
),
issues AS (
  SELECT issue_date, category FROM inv
  UNION ALL SELECT issue_date, 'Duplicate' FROM ranked WHERE rn > 1
)
SELECT issue_date, category, count(*) AS issue_count FROM issues
WHERE issue_date >= DATE '2026-07-03' - 90 GROUP BY 1, 2
