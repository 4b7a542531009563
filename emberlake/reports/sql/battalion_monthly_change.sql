WITH dated AS (
  SELECT battalion AS unit, {start:month} AS month, incident_number FROM {typed:source_incidents} WHERE month IS NOT NULL
), calendar AS (
  SELECT unit AS battalion,
         unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS month_start
  FROM (SELECT DISTINCT unit FROM dated)
), counts AS (
  SELECT battalion, month_start, count(DISTINCT incident_number) AS n_incidents
  FROM calendar LEFT JOIN dated ON unit IS NOT DISTINCT FROM battalion AND month = month_start
  GROUP BY ALL
)
SELECT *,
       lag(n_incidents) OVER (PARTITION BY battalion ORDER BY month_start) AS previous_incidents,
       (n_incidents - previous_incidents) / nullif(previous_incidents, 0) AS change_ratio,
       rank() OVER (PARTITION BY month_start ORDER BY n_incidents DESC)::INT AS month_rank
FROM counts
