SELECT count(*)::INT AS days_loaded, coalesce(sum(n), 0)::BIGINT AS rows_loaded, rows_loaded AS rows_stored
FROM (SELECT count(*) AS n FROM {typed:source_incidents} GROUP BY incident_day)
