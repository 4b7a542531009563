WITH alarms AS (
  SELECT neighborhood_district AS district, {time:alarm_dttm} AS alarm
  FROM {typed:source_incidents}
  WHERE alarm IS NOT NULL
), slots AS (
  SELECT neighborhood_district, (slot // 24 + 1)::INT AS iso_weekday, (slot % 24)::INT AS hour_of_day
  FROM (SELECT district AS neighborhood_district, unnest(range(168)) AS slot FROM (SELECT DISTINCT district FROM alarms))
)
SELECT neighborhood_district, iso_weekday, hour_of_day, count(alarm) AS n_rows,
       count(alarm) / sum(count(alarm)) OVER (PARTITION BY neighborhood_district) AS district_share
FROM slots
LEFT JOIN alarms
  ON district IS NOT DISTINCT FROM neighborhood_district AND isodow(alarm) = iso_weekday AND hour(alarm) = hour_of_day
GROUP BY 1, 2, 3
