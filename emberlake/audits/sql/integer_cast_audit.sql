WITH cells AS (
  SELECT field_name, text, {int:text} AS value
  FROM source_incidents UNPIVOT INCLUDE NULLS (text FOR field_name IN ({integer_fields}))
)
SELECT field_name,
       count(cells.field_name) - count(text) AS n_missing,
       count(text) - count(value) AS n_lost,
       count(*) FILTER (text = value::VARCHAR) AS n_clean,
       count(value) - n_clean AS n_altered,
       min(value) AS min_value, max(value) AS max_value, sum(value)::BIGINT AS sum_value
FROM unnest({integer_names}) AS fields (field_name) LEFT JOIN cells USING (field_name)
GROUP BY field_name
