SELECT {day:incident_date} AS incident_day, count(*) AS n_rows
FROM source_incidents
GROUP BY ALL
