WITH fires AS (
  SELECT 'area_of_fire_origin=' || {code:area_of_fire_origin} AS origin,
         'heat_source=' || {code:heat_source} AS heat,
         'ignition_cause=' || {code:ignition_cause} AS cause,
         'ignition_factor_primary=' || {code:ignition_factor_primary} AS factor,
         'item_first_ignited=' || {code:item_first_ignited} AS item
  FROM source_incidents
  WHERE primary_situation LIKE '1%'
), subsets AS (
  SELECT [origin, heat, cause, factor, item] AS items,
         5 - bit_count(grouping(origin, heat, cause, factor, item))::INT AS n_items,
         count(*) AS n_fires
  FROM fires
  GROUP BY CUBE (origin, heat, cause, factor, item)
)
SELECT array_to_string(items, ',') AS pattern, n_items, n_fires, n_fires / (SELECT count(*) FROM fires) AS support
FROM subsets
WHERE n_items > 0 AND list_count(items) = n_items AND n_fires * 50 >= (SELECT count(*) FROM fires)
