WITH both_sides AS (
  SELECT *, true AS is_before FROM {typed:prior_incidents}
  UNION ALL
  SELECT *, false FROM {typed:source_incidents}
)
SELECT {start:month} AS month_start, neighborhood_district, battalion,
       count(*) FILTER (is_before) AS rows_before,
       count(*) FILTER (NOT is_before) AS rows_after,
       coalesce(sum(suppression_personnel) FILTER (is_before), 0)::BIGINT AS personnel_before,
       coalesce(sum(suppression_personnel) FILTER (NOT is_before), 0)::BIGINT AS personnel_after,
       coalesce(sum(civilian_injuries) FILTER (is_before), 0)::BIGINT AS injuries_before,
       coalesce(sum(civilian_injuries) FILTER (NOT is_before), 0)::BIGINT AS injuries_after
FROM both_sides
GROUP BY 1, 2, 3
HAVING rows_before <> rows_after OR personnel_before <> personnel_after OR injuries_before <> injuries_after
