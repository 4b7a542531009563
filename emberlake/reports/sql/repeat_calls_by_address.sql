WITH calls AS (
  SELECT *, count(*) AS n_rows
  FROM (SELECT {address:address} AS address, {time:alarm_dttm} AS alarm_at FROM source_incidents)
  WHERE address IS NOT NULL AND alarm_at IS NOT NULL
  GROUP BY ALL
)
SELECT *,
       date_diff('second', lag(alarm_at) OVER history, alarm_at) AS seconds_since_previous,
       count(*) OVER (history RANGE INTERVAL 604800 SECOND PRECEDING) - 1 AS calls_prior_7_days
FROM calls
WINDOW history AS (PARTITION BY address ORDER BY alarm_at)
