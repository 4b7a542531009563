WITH lines AS (
  SELECT line_id, id, {day:incident_date} AS incident_day, [{text_fields}] AS fields FROM {readable_lines} WHERE id <> ''
), stored AS (
  SELECT id, {day:incident_date} AS stored_day, [{text_fields}] AS stored_fields FROM prior_incidents
)
SELECT line_id, id, incident_day,
       CASE WHEN count(stored_fields) = 0 THEN 'new'
            WHEN bool_or(fields IS NOT DISTINCT FROM stored_fields) THEN 'unchanged'
            WHEN bool_and(incident_day IS DISTINCT FROM stored_day) THEN 'moved'
            ELSE 'corrected' END AS verdict
FROM lines LEFT JOIN stored USING (id)
GROUP BY 1, 2, 3
