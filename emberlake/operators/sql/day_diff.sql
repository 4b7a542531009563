WITH both_sides AS (
  SELECT *, 1 AS in_source FROM {typed:source_incidents}
  UNION ALL
  SELECT *, 0 FROM {typed:prior_incidents}
), copies AS (
  SELECT * EXCLUDE (in_source), sum(in_source) AS at_source, sum(1 - in_source) AS in_store
  FROM both_sides
  GROUP BY ALL
)
SELECT incident_day,
       sum(at_source)::BIGINT AS source_rows,
       sum(in_store)::BIGINT AS stored_rows,
       CASE WHEN sum(in_store) = 0 THEN 'added'
            WHEN sum(at_source) = 0 THEN 'removed'
            WHEN bool_and(at_source = in_store) THEN 'same'
            ELSE 'changed' END AS day_status
FROM copies
GROUP BY incident_day
