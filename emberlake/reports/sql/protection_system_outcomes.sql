SELECT {code:property_use} AS property_code,
       {code:detectors_present} AS detector_code,
       {code:automatic_extinguishing_system_present} AS system_code,
       count(*) AS n_fires,
       count(*) FILTER (civilian_injuries > 0 OR civilian_fatalities > 0) AS n_harmful,
       n_harmful / n_fires AS harmful_share,
       avg(number_of_sprinkler_heads_operating) AS mean_sprinkler_heads
FROM {typed:source_incidents}
WHERE primary_situation LIKE '1%'
GROUP BY 1, 2, 3
