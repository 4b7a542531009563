WITH source AS (FROM {typed:source_incidents}),
stored AS (FROM {typed:prior_incidents}),
differences AS ((FROM source EXCEPT ALL FROM stored) UNION ALL (FROM stored EXCEPT ALL FROM source))
SELECT incident_day,
       CASE WHEN NOT EXISTS (FROM stored WHERE stored.incident_day IS NOT DISTINCT FROM source.incident_day)
              THEN 'added'
            WHEN EXISTS (FROM differences WHERE differences.incident_day IS NOT DISTINCT FROM source.incident_day)
              THEN 'changed'
            ELSE 'same' END AS day_status,
       {flat}
FROM source
