WITH dated AS (
  SELECT neighborhood_district AS district, incident_day AS day FROM {typed:source_incidents} WHERE day IS NOT NULL
), calendar AS (
  SELECT district AS neighborhood_district,
         unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM dated))::DATE AS incident_day
  FROM (SELECT DISTINCT district FROM dated)
), counts AS (
  SELECT neighborhood_district, incident_day, count(day) AS n_rows
  FROM calendar LEFT JOIN dated ON district IS NOT DISTINCT FROM neighborhood_district AND day = incident_day
  GROUP BY ALL
)
SELECT *,
       avg(n_rows) OVER (PARTITION BY neighborhood_district ORDER BY incident_day ROWS 6 PRECEDING) AS mean_7_days,
       sum(n_rows) OVER (PARTITION BY neighborhood_district, year(incident_day) ORDER BY incident_day)::BIGINT
         AS year_to_date
FROM counts
