WITH distinct_rows AS (SELECT DISTINCT * FROM source_incidents)
SELECT incident_number,
       count(*) OVER incident AS n_records,
       count(DISTINCT exposure_number) OVER incident AS n_exposures,
       (sum(coalesce(fire_fatalities, 0)::BIGINT + coalesce(civilian_fatalities, 0)) OVER incident)::BIGINT AS fatalities,
       (sum(coalesce(fire_injuries, 0)::BIGINT + coalesce(civilian_injuries, 0)) OVER incident)::BIGINT AS injuries,
       incident_day, neighborhood_district, battalion
FROM {typed:distinct_rows}
WHERE incident_number IS NOT NULL
WINDOW incident AS (PARTITION BY incident_number)
QUALIFY 1 = row_number() OVER (
  incident
  ORDER BY exposure_number NULLS LAST, incident_day NULLS LAST, neighborhood_district NULLS LAST, battalion NULLS LAST)
