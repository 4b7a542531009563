WITH records AS {typed:source_incidents}
SELECT 'neighborhood' AS district_kind, neighborhood_district AS district, {measures} FROM records GROUP BY 2
UNION ALL
SELECT 'supervisor', nullif(supervisor_district, ''), {measures} FROM records GROUP BY 2
