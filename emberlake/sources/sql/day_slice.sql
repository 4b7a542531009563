SELECT incident_day, {flat}
FROM {typed:source_incidents}
WHERE incident_day = DATE '2023-12-31'
