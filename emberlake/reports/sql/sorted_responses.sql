SELECT neighborhood_district, list(seconds ORDER BY seconds)
FROM (SELECT *, date_diff('second', {time:alarm_dttm}, {time:arrival_dttm}) AS seconds
      FROM {typed:source_incidents})
WHERE seconds >= 0
GROUP BY ALL
