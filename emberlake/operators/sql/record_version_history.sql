WITH snapshots AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_day ORDER BY snapshot_seq) AS step
  FROM (SELECT DISTINCT snapshot_day, snapshot_seq FROM day_snapshots)
), states AS (
  SELECT snapshot_day, snapshot_seq, step, record.id AS id,
         list_sort(list(DISTINCT to_json(record)::VARCHAR)) AS state,
         min(record.primary_situation) AS situation
  FROM day_snapshots JOIN snapshots USING (snapshot_day, snapshot_seq)
  WHERE record.id <> ''
  GROUP BY ALL
), stretches AS (
  SELECT *, step - row_number() OVER (PARTITION BY snapshot_day, id, state ORDER BY step) AS stretch FROM states
), versions AS (
  SELECT snapshot_day, id, min(snapshot_seq) AS from_seq, max(step) + 1 AS step, min(situation) AS primary_situation
  FROM stretches
  GROUP BY snapshot_day, id, state, stretch
)
SELECT snapshot_day, id,
       row_number() OVER (PARTITION BY snapshot_day, id ORDER BY from_seq)::INT AS version_number,
       from_seq,
       snapshots.snapshot_seq AS to_seq,
       CASE WHEN state IS NOT NULL THEN 'changed' WHEN to_seq IS NOT NULL THEN 'deleted' END AS ended_by,
       primary_situation
FROM versions
LEFT JOIN snapshots USING (snapshot_day, step)
LEFT JOIN states USING (snapshot_day, step, id)
