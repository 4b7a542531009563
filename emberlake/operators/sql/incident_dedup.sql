SELECT id, incident_date, primary_situation, close_dttm, suppression_personnel,
       len(list_filter([{text_fields}], lambda field: field <> ''))::INT AS n_filled,
       CASE WHEN id <> '' THEN count(*) OVER (PARTITION BY id) ELSE 1 END AS n_copies
FROM source_incidents
QUALIFY coalesce(id, '') = '' OR 1 = row_number() OVER (
  PARTITION BY id
  ORDER BY n_filled DESC, incident_date NULLS LAST, primary_situation NULLS LAST, close_dttm NULLS LAST,
           suppression_personnel NULLS LAST)
