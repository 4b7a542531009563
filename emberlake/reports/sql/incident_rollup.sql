SELECT grouping(week_start, neighborhood_district, battalion)::INT AS totals_mask,
       week_start, neighborhood_district, battalion, {measures}
FROM (SELECT *, {start:week} AS week_start FROM {typed:source_incidents})
GROUP BY ROLLUP (week_start, neighborhood_district, battalion)
HAVING count(*) > 0
