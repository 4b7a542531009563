WITH reloaded AS {newest_snapshot_records:day_snapshots},
records AS (
  SELECT * REPLACE (snapshot_day AS incident_day) FROM {typed:reloaded}
  UNION ALL BY NAME
  FROM {typed:prior_incidents} ANTI JOIN day_snapshots ON incident_day = snapshot_day
)
SELECT incident_day, neighborhood_district, battalion, {measures}
FROM records
GROUP BY ALL
