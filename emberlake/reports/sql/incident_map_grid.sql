SELECT {start:month} AS month_start, floor(longitude * 512)::INT AS cell_x, floor(latitude * 512)::INT AS cell_y,
       count(*) AS n_rows, count(*) FILTER (primary_situation LIKE '1%') AS n_fires,
       avg(longitude) AS mean_longitude, avg(latitude) AS mean_latitude
FROM {located:source_incidents}
GROUP BY ALL
