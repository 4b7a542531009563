WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
  SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                        ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
  FROM places
), judged AS (
  SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
  FROM windows
), kept AS (
  FROM judged
  QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
)
SELECT doc_id, size AS n_words, size - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS size FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, size
