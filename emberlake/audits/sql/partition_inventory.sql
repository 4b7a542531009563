WITH files AS (
  SELECT *, list_reverse(string_split(object_name, '/'))[2:] AS folders
  FROM lake_objects
  WHERE starts_with(object_name, 'incidents/') AND ends_with(object_name, '.parquet')
), escaped AS (
  SELECT *, list_transform(
    ['incident_date=', 'neighborhood_district=', 'battalion='],
    lambda key: substr(list_filter(folders, lambda folder: starts_with(folder, key))[1], length(key) + 1)) AS texts
  FROM files
), decoded AS (
  SELECT *, list_transform(texts, lambda text:
    CASE WHEN text NOT IN ('', '__HIVE_DEFAULT_PARTITION__') THEN array_to_string(list_transform(
      regexp_extract_all(text, '(?s)%[0-9a-fA-F][0-9a-fA-F]|.'),
      lambda piece: CASE WHEN length(piece) = 3 THEN chr(('0x' || piece[2:])::INT) ELSE piece END), '') END) AS keys
  FROM escaped
)
SELECT keys[1] AS incident_date, keys[2] AS neighborhood_district, keys[3] AS battalion,
       count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS n_small,
       count(*) FILTER (list_contains(folders, '_temporary')) AS n_temporary,
       max(modified_at) AS last_modified
FROM decoded
GROUP BY ALL
