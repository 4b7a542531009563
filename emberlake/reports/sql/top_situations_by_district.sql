WITH counts AS (
  SELECT {start:month} AS month_start, neighborhood_district, {code:primary_situation} AS situation_code,
         count(*) AS n_rows
  FROM {typed:source_incidents}
  WHERE situation_code IS NOT NULL
  GROUP BY ALL
)
SELECT month_start, neighborhood_district,
       row_number() OVER (area ORDER BY n_rows DESC, situation_code)::INT AS situation_rank,
       situation_code, n_rows, n_rows / sum(n_rows) OVER area AS group_share
FROM counts
WINDOW area AS (PARTITION BY month_start, neighborhood_district)
QUALIFY situation_rank <= 3
