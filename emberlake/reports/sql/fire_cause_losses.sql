SELECT neighborhood_district, {code:ignition_cause} AS cause_code, count(*) AS n_fires,
       sum(list_sum([0, fire_fatalities, civilian_fatalities]))::BIGINT AS fatalities,
       sum(list_sum([0, fire_injuries, civilian_injuries]))::BIGINT AS injuries,
       sum(list_sum([0, number_of_floors_with_minimum_damage, number_of_floors_with_significant_damage,
                     number_of_floors_with_heavy_damage, number_of_floors_with_extreme_damage]))::BIGINT
         AS floors_damaged
FROM {typed:source_incidents}
WHERE primary_situation LIKE '1%'
GROUP BY ALL
