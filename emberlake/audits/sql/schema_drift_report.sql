WITH declared AS (
  SELECT unnest(list_append({text_names}, 'point')) AS field_name, true AS is_declared
), sent AS (
  SELECT member.key AS field_name, landed_at, member.type AS kind
  FROM (SELECT line_id, landed_at, object FROM {readable_lines}), json_each(object) AS member
  QUALIFY member.id = max(member.id) OVER (PARTITION BY line_id, member.key)
)
SELECT field_name, coalesce(is_declared, false) AS is_declared, count(kind) AS n_present,
       count(*) FILTER (kind = 'VARCHAR') AS n_string,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (kind = 'NULL') AS n_null,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY', 'BOOLEAN')) AS n_other,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM declared FULL JOIN sent USING (field_name)
GROUP BY ALL
