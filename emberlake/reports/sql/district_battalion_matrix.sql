SELECT {start:quarter} AS quarter_start, neighborhood_district,
       count(*) FILTER (battalion = 'B01') AS b01,
       count(*) FILTER (battalion = 'B02') AS b02,
       count(*) FILTER (battalion = 'B03') AS b03,
       count(*) FILTER (battalion = 'B04') AS b04,
       count(*) FILTER (battalion = 'B05') AS b05,
       count(*) FILTER (battalion = 'B06') AS b06,
       count(*) FILTER (battalion IS NULL) AS n_unknown,
       count(*) FILTER (NOT regexp_full_match(battalion, 'B0[1-6]')) AS n_other,
       count(*) AS n_rows
FROM {typed:source_incidents}
GROUP BY ALL
