WITH pages AS (
  SELECT feed_day, fetch_number, page_number, json_extract(page, '$[*]') AS elements
  FROM (SELECT *, {json:body} AS page FROM sync_responses)
  WHERE http_status = 200 AND json_type(page) = 'ARRAY' AND page_number >= 0
  QUALIFY response_id = max(response_id) OVER (PARTITION BY feed_day, fetch_number, page_number)
), walked AS (
  FROM pages
  QUALIFY page_number <= min(page_number) FILTER (len(elements) = 0) OVER (PARTITION BY feed_day, fetch_number)
), complete AS (
  SELECT feed_day, fetch_number FROM walked GROUP BY feed_day, fetch_number HAVING count(*) = max(page_number) + 1
), records AS (
  SELECT feed_day, fetch_number, {record:element}
  FROM (SELECT feed_day, fetch_number, unnest(elements) AS element FROM walked)
  WHERE json_type(element) = 'OBJECT'
), contents AS (
  SELECT feed_day, fetch_number, list_sort(list(to_json(struct_pack({text_fields}, point))::VARCHAR)) AS content
  FROM {typed:records}
  GROUP BY ALL
), trusted AS (
  SELECT feed_day, max(fetch_number) AS stored_fetch, arg_max(len(held), fetch_number) AS stored_rows
  FROM (SELECT *, coalesce(content, []) AS held
        FROM complete LEFT JOIN contents USING (feed_day, fetch_number)
        QUALIFY held = lag(held) OVER (PARTITION BY feed_day ORDER BY fetch_number))
  GROUP BY ALL
)
SELECT feed_day AS incident_day, n_fetches, coalesce(n_complete, 0) AS n_complete, stored_fetch,
       coalesce(stored_rows, 0) AS n_rows
FROM (SELECT feed_day, count(DISTINCT fetch_number) AS n_fetches FROM sync_responses GROUP BY ALL)
LEFT JOIN (SELECT feed_day, count(*) AS n_complete FROM complete GROUP BY ALL) USING (feed_day)
LEFT JOIN trusted USING (feed_day)
