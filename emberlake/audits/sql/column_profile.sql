WITH counts AS (
  SELECT field_name, text, count(*) AS n
  FROM source_incidents UNPIVOT INCLUDE NULLS (text FOR field_name IN ({text_fields}))
  GROUP BY ALL
)
SELECT field_name,
       coalesce(max(n) FILTER (text IS NULL), 0) AS n_null,
       coalesce(max(n) FILTER (text = ''), 0) AS n_empty,
       count(text) AS n_distinct,
       max(length(text))::INT AS max_length,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM unnest({text_names}) AS fields (field_name) LEFT JOIN counts USING (field_name)
GROUP BY field_name
