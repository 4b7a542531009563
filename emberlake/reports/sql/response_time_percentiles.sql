WITH responses AS (
  SELECT {start:month} AS month_start, battalion, date_diff('second', {time:alarm_dttm}, {time:arrival_dttm}) AS seconds
  FROM {typed:source_incidents}
)
SELECT month_start, battalion, count(*) AS n_rows, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 90 + 99) // 100] AS p90_seconds,
       max(seconds) AS max_seconds
FROM responses
WHERE seconds >= 0
GROUP BY 1, 2
