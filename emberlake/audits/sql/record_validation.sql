SELECT id, incident_date, alarm_dttm, concat_ws(',',
         CASE WHEN id IS NULL OR id = '' THEN 'missing_id' END,
         CASE WHEN id <> '' AND count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
         CASE WHEN incident_day IS NULL THEN 'bad_day' END,
         CASE WHEN {time:alarm_dttm} IS NULL THEN 'bad_alarm' END,
         CASE WHEN times <> list_sort(times) THEN 'time_order' END,
         CASE WHEN neighborhood_district IS NULL THEN 'missing_district' END,
         CASE WHEN battalion IS NULL THEN 'missing_battalion' END,
         CASE WHEN point IS NULL THEN NULL
              WHEN len(point.coordinates) = 2 AND abs(x) <= 180 AND abs(y) <= 90 AND (x <> 0 OR y <> 0) THEN NULL
              ELSE 'bad_point' END) AS problems
FROM (
  SELECT *, try_cast(point.coordinates[1] AS DOUBLE) AS x, try_cast(point.coordinates[2] AS DOUBLE) AS y,
         list_filter([{time:alarm_dttm}, {time:arrival_dttm}, {time:close_dttm}], lambda t: t IS NOT NULL) AS times
  FROM {typed:source_incidents})
QUALIFY problems <> ''
