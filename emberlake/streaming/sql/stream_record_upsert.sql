WITH lines AS {readable_lines}
SELECT id, line_id, landed_at, incident_day, primary_situation, close_dttm, suppression_personnel,
       count(*) OVER (PARTITION BY id) AS n_lines
FROM {typed:lines}
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
