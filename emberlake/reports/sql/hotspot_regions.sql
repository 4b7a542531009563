WITH RECURSIVE cells AS (
  SELECT floor(longitude * 512)::INT AS x, floor(latitude * 512)::INT AS y, count(*) AS n
  FROM {located:source_incidents}
  GROUP BY ALL
), busy AS (
  FROM cells WHERE n > (SELECT avg(n) FROM cells)
), reach AS (
  SELECT x AS cell_x, y AS cell_y, n AS n_rows, x, y, n FROM busy
  UNION
  SELECT cell_x, cell_y, n_rows, busy.* FROM reach JOIN busy ON abs(busy.x - reach.x) <= 1 AND abs(busy.y - reach.y) <= 1
)
SELECT cell_x, cell_y, n_rows, min([x, y])[1] AS region_x, min([x, y])[2] AS region_y,
       count(*) AS region_cells, sum(n)::BIGINT AS region_rows
FROM reach
GROUP BY 1, 2, 3
