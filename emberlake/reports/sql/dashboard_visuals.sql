WITH labelled AS (
  SELECT *,
         unnest(['headline', 'daily_trend', 'monthly_trend', 'districts', 'battalions', 'situation_classes']) AS chart,
         unnest(['all records', incident_day::VARCHAR, {start:month}::VARCHAR, neighborhood_district, battalion,
                 left({code:primary_situation}, 1)]) AS label
  FROM {typed:prior_incidents}
)
SELECT chart, label, {measures}
FROM labelled
GROUP BY ALL
