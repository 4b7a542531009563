WITH winners AS (
  FROM {readable_lines}
  WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT id, incident_day, line_id, primary_situation, close_dttm, suppression_personnel
FROM {typed:winners}
UNION ALL
SELECT id, incident_day, NULL, primary_situation, close_dttm, suppression_personnel
FROM {typed:prior_incidents} ANTI JOIN winners USING (id)
