WITH counts AS (
  SELECT neighborhood_district, incident_day, count(*) AS n_rows
  FROM {typed:source_incidents}
  WHERE incident_day IS NOT NULL
  GROUP BY ALL
), baselines AS (
  SELECT judged.* EXCLUDE (back), coalesce(earlier.n_rows, 0) AS n
  FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM counts) AS judged
  LEFT JOIN counts AS earlier
    ON earlier.neighborhood_district IS NOT DISTINCT FROM judged.neighborhood_district
   AND earlier.incident_day = judged.incident_day - back
  WHERE judged.incident_day >= (SELECT min(incident_day) + 28 FROM counts)
)
SELECT neighborhood_district, incident_day, n_rows, avg(n) AS baseline_mean, stddev_pop(n) AS baseline_stddev
FROM baselines
GROUP BY 1, 2, 3
HAVING n_rows >= 3 AND n_rows > baseline_mean + 3 * baseline_stddev + 1e-9
