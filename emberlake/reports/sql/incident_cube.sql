SELECT grouping(month_start, neighborhood_district, battalion)::INT AS totals_mask,
       month_start, neighborhood_district, battalion, {measures}
FROM (SELECT *, {start:month} AS month_start FROM {typed:source_incidents})
GROUP BY CUBE (month_start, neighborhood_district, battalion)
HAVING count(*) > 0
