SELECT date_trunc('hour', alarm) AS hour_start, battalion, count(*) AS n_records
FROM (SELECT DISTINCT id, {time:alarm_dttm} AS alarm, nullif(battalion, '') AS battalion FROM {readable_lines})
WHERE id <> '' AND alarm IS NOT NULL
GROUP BY ALL
