WITH calendar AS (
  SELECT generate_series::DATE AS incident_day FROM generate_series(DATE '2023-11-01', DATE '2023-12-31', INTERVAL 1 DAY)
), stored AS (
  SELECT incident_day, count(*) AS n, sum(suppression_personnel)::BIGINT AS personnel
  FROM {typed:prior_incidents} GROUP BY ALL
), source AS (
  SELECT incident_day, count(*) AS n, sum(suppression_personnel)::BIGINT AS personnel
  FROM {typed:source_incidents} GROUP BY ALL
)
SELECT incident_day, true AS in_range, coalesce(stored.n, 0) AS rows_before, coalesce(source.n, 0) AS rows_after,
       source.personnel AS suppression_personnel
FROM calendar LEFT JOIN stored USING (incident_day) LEFT JOIN source USING (incident_day)
UNION ALL
SELECT incident_day, false, n, n, personnel FROM stored ANTI JOIN calendar USING (incident_day)
