WITH records AS (
  FROM {typed:prior_incidents} WHERE incident_day <> DATE '2024-01-20'
  UNION ALL
  FROM {typed:source_incidents} WHERE incident_day = DATE '2024-01-20'
)
SELECT {start:week} AS week_start, battalion, {measures}
FROM records
WHERE incident_day BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY ALL
