WITH cells AS (
  SELECT field_name, {code:text} AS code, nullif(ltrim(substr(trim(text, ' '), length(code) + 1), ' -'), '') AS spelling
  FROM source_incidents
  UNPIVOT (text FOR field_name IN (primary_situation, action_taken_primary, property_use, ignition_cause, heat_source))
)
SELECT field_name, code, sum(n)::BIGINT AS n_rows, count(spelling) AS n_labels,
       first(spelling ORDER BY n DESC, spelling) FILTER (spelling IS NOT NULL) AS label
FROM (SELECT *, count(*) AS n FROM cells WHERE code IS NOT NULL GROUP BY ALL)
GROUP BY field_name, code
