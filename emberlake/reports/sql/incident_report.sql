SELECT {start:month} AS month_start, neighborhood_district, battalion, {measures}
FROM {typed:source_incidents}
WHERE incident_day BETWEEN DATE '2023-11-01' AND DATE '2023-12-31'
GROUP BY ALL
