SELECT grain, date_trunc(grain, incident_day)::DATE AS period_start, {measures}
FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM {typed:source_incidents})
GROUP BY ALL
