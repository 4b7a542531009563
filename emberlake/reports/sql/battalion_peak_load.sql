WITH spans AS (
  SELECT battalion, {time:alarm_dttm} AS opened, {time:close_dttm} AS closed
  FROM {typed:source_incidents}
  WHERE closed > opened
), loads AS (
  SELECT *, (SELECT count(*) FROM spans AS other
             WHERE other.battalion IS NOT DISTINCT FROM own.battalion
               AND other.opened <= own.opened AND own.opened < other.closed) AS n_open
  FROM spans AS own
)
SELECT battalion, opened::DATE AS alarm_date, count(*) AS n_started, max(n_open) AS peak_open,
       first(opened ORDER BY n_open DESC, opened) AS peak_at
FROM loads
GROUP BY 1, 2
