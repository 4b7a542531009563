WITH RECURSIVE sizes AS (
  SELECT run_id, page_offset, len(elements) AS size FROM {pages}
), walk AS (
  SELECT run_id, page_limit, page_offset, size
  FROM load_runs JOIN sizes USING (run_id)
  WHERE page_limit > 0 AND page_offset = 0
  UNION ALL
  SELECT walk.run_id, page_limit, sizes.page_offset, sizes.size
  FROM walk JOIN sizes ON sizes.run_id = walk.run_id AND sizes.page_offset = walk.page_offset + page_limit
  WHERE walk.size > 0
), applied AS (
  SELECT run_id, started_at, CASE WHEN length(day_arg) = 10 THEN {day:day_arg} END AS run_day
  FROM load_runs
  WHERE run_id IN (SELECT run_id FROM walk WHERE size = 0) AND (day_arg IS NULL OR run_day IS NOT NULL)
), records AS (
  SELECT coalesce(run_day, {day:incident_date}) AS incident_day, *
  FROM applied JOIN walk USING (run_id) JOIN {page_records} USING (run_id, page_offset)
), claims AS (
  SELECT incident_day, started_at, run_id FROM records
  UNION
  SELECT run_day, started_at, run_id FROM applied WHERE run_day IS NOT NULL
)
SELECT incident_day, run_id, id,
       {int:incident_number} AS incident_number,
       {int:suppression_personnel} AS suppression_personnel
FROM records
WHERE NOT EXISTS (
  FROM claims
  WHERE claims.incident_day IS NOT DISTINCT FROM records.incident_day
    AND (claims.started_at, claims.run_id) > (records.started_at, records.run_id))
