WITH readable AS {readable_lines}
SELECT line_id, true AS accepted, incident_day, {flat_numeric}
FROM {typed:readable}
UNION ALL BY NAME
SELECT line_id, false AS accepted
FROM landed_records ANTI JOIN readable USING (line_id)
