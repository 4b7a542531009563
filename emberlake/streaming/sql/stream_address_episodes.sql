WITH calls AS (
  SELECT DISTINCT {address:address} AS address, {time:alarm_dttm} AS alarm FROM {readable_lines}
), gaps AS (
  SELECT *, date_diff('second', lag(alarm) OVER (PARTITION BY address ORDER BY alarm), alarm) AS gap
  FROM calls
  WHERE address IS NOT NULL AND alarm IS NOT NULL
)
SELECT address, min(alarm) AS first_alarm, max(alarm) AS last_alarm, count(*) AS n_calls
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY address ORDER BY alarm) AS episode FROM gaps)
GROUP BY address, episode
