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
), walked AS (
  SELECT run_id, count(*) FILTER (size > 0) AS pages, sum(size)::BIGINT AS records, min(size) = 0 AS ended
  FROM walk
  GROUP BY run_id
), answered AS (
  SELECT run_id, count(*) AS responses, count(*) FILTER (http_status = 200 AND json_type({json:body}) = 'ARRAY') AS good
  FROM feed_pages
  GROUP BY run_id
)
SELECT run_id,
       coalesce(responses, 0) AS n_responses,
       coalesce(responses - good, 0) AS n_failed,
       coalesce(pages, 0) AS n_pages,
       coalesce(records, 0) AS n_records,
       coalesce(ended, false) AS is_complete,
       CASE WHEN NOT is_complete THEN n_pages * page_limit END AS resume_offset
FROM load_runs LEFT JOIN walked USING (run_id) LEFT JOIN answered USING (run_id)
