SELECT grain, date_trunc(grain, incident_day)::DATE, battalion,
       count(*), count(DISTINCT incident_number), count(DISTINCT {address:address})
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM {typed:source_incidents})
WHERE incident_day IS NOT NULL
GROUP BY ALL
