SELECT incident_day, date_diff('second', {time:alarm_dttm}, {time:arrival_dttm}) AS seconds
FROM {typed:source_incidents}
WHERE incident_day IS NOT NULL AND seconds BETWEEN 1 AND 3600
