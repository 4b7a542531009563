WITH spans AS (
  SELECT battalion, {time:alarm_dttm} AS opened, {time:close_dttm} AS closed,
         greatest(suppression_personnel, 0)::BIGINT + greatest(ems_personnel, 0) + greatest(other_personnel, 0) AS crew
  FROM {typed:source_incidents}
  WHERE closed > opened AND closed <= opened + INTERVAL 7 DAY
)
SELECT battalion, hour_start, count(*) AS n_open,
       sum(crew * date_diff('second', greatest(opened, hour_start), least(closed, hour_start + INTERVAL 1 HOUR)))::BIGINT
         AS person_seconds
FROM (SELECT *, unnest(range(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start FROM spans)
GROUP BY ALL
