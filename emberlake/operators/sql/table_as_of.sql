WITH landed AS (FROM day_snapshots WHERE landed_at <= TIMESTAMP '2024-01-08 00:00:00')
SELECT snapshot_day, snapshot_seq, id, primary_situation, close_dttm,
       {int:suppression_personnel} AS suppression_personnel
FROM {newest_snapshot_records:landed}
