WITH RECURSIVE calls AS (
  SELECT DISTINCT incident_number AS incident, nullif(call_number, '') AS call_number
  FROM {typed:source_incidents}
  WHERE incident_number IS NOT NULL
), reach AS (
  SELECT incident AS incident_number, incident AS reached FROM calls
  UNION
  SELECT incident_number, other.incident
  FROM reach JOIN calls AS own ON own.incident = reached JOIN calls AS other USING (call_number)
)
SELECT incident_number, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY ALL
