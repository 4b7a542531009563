WITH objects AS (
  SELECT object_name, regexp_extract(object_name, '^incidents/([^/]{10})/', 1) AS folder FROM lake_objects
), stored AS (
  SELECT {day:folder} AS incident_day,
         bool_or(object_name = 'incidents/' || folder || '/_SUCCESS') AS is_marked,
         count(*) FILTER (ends_with(object_name, '.parquet')) AS files
  FROM objects
  GROUP BY ALL
), source AS (
  SELECT {day:incident_date} AS incident_day, count(*) AS n FROM source_incidents GROUP BY ALL
)
SELECT incident_day,
       CASE WHEN files IS NULL THEN 'missing'
            WHEN NOT is_marked THEN 'unfinished'
            WHEN n > 0 AND files = 0 THEN 'empty'
            WHEN n IS NULL AND files > 0 THEN 'withdrawn' END AS reason,
       coalesce(n, 0) AS source_rows,
       coalesce(files, 0) AS n_files
FROM stored FULL JOIN source USING (incident_day)
WHERE incident_day IS NOT NULL AND reason IS NOT NULL
