WITH both_sides AS (
  SELECT 'prior' AS side, id, [{text_fields}, to_json(point)::VARCHAR] AS fields FROM prior_incidents WHERE id <> ''
  UNION ALL
  SELECT 'source', id, [{text_fields}, to_json(point)::VARCHAR] FROM source_incidents WHERE id <> ''
), changed_ids AS (
  SELECT id, count(*) FILTER (side = 'prior') AS prior_rows, count(*) FILTER (side = 'source') AS source_rows
  FROM both_sides
  WHERE id IN (SELECT id FROM both_sides GROUP BY id, fields HAVING count(DISTINCT side) = 1)
  GROUP BY id
), cells AS (
  SELECT side, id, unnest(fields) AS value, generate_subscripts(fields, 1) AS place
  FROM both_sides SEMI JOIN changed_ids USING (id)
), changed_places AS (
  SELECT DISTINCT id, place FROM cells GROUP BY id, place, value HAVING count(DISTINCT side) = 1
), changed_names AS (
  SELECT id, string_agg(list_append({text_names}, 'point')[place], ',' ORDER BY place) AS names
  FROM changed_places
  GROUP BY id
)
SELECT id,
       CASE WHEN prior_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'delete' ELSE 'update' END AS change_type,
       prior_rows,
       source_rows,
       CASE WHEN change_type = 'update' THEN coalesce(names, '') END AS changed_fields
FROM changed_ids LEFT JOIN changed_names USING (id)
