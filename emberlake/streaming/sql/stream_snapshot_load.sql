WITH records AS {newest_snapshot_records:day_snapshots}
SELECT snapshot_day AS incident_day, snapshot_seq, {flat}
FROM {typed:records}
