SELECT incident_day, {text_fields},
       point.type AS point_type, point.coordinates[1] AS longitude, point.coordinates[2] AS latitude
FROM {typed:source_incidents}
