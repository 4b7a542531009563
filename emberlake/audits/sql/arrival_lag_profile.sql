WITH lags AS (
  SELECT (landed_at::DATE - {day:incident_date})::INT AS lag_days,
         row_number() OVER (PARTITION BY id ORDER BY landed_at, line_id) = 1 AS is_first
  FROM {readable_lines}
  WHERE id <> '' AND lag_days IS NOT NULL
)
SELECT lag_days, count(*) FILTER (is_first) AS n_first, count(*) FILTER (NOT is_first) AS n_later,
       sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS covered_share
FROM lags
GROUP BY lag_days
