SELECT run_id, id, count(DISTINCT page_offset) AS n_pages, count(*) AS n_copies,
       min(page_offset) AS first_offset, max(page_offset) AS last_offset
FROM {page_records}
WHERE id <> ''
GROUP BY run_id, id
HAVING n_pages > 1
