WITH records AS {newest_snapshot_records:day_snapshots}
SELECT date_trunc('week', snapshot_day)::DATE AS week_start, neighborhood_district, battalion, count(*) AS n_rows,
       sum(suppression_personnel)::BIGINT AS suppression_personnel,
       sum(civilian_injuries)::BIGINT AS civilian_injuries
FROM {typed:records}
GROUP BY ALL
