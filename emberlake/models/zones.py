"""Cluster distinct call locations into demand zones using k-means, weighted by call count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, struct

from emberlake.functions.geo import PlanarProjection
from emberlake.operators.hints import with_computed
from emberlake.operators.records import located
from emberlake.scratch import materialize

Centre = tuple[float, float]


def fit_zones(
    records: DataFrame,
    k: int = 12,
    projection: PlanarProjection = PlanarProjection(),
    seed: int = 0,
) -> DataFrame:
    """Fit ``k`` zones and return each zone's centre, point count and sum of squared distances.

    Zones are numbered from west to east and are never empty. Fewer than ``k`` are returned only if there are
    fewer than ``k`` distinct locations.
    """
    points = materialize(
        located(records)
        .groupBy("longitude", "latitude")
        .agg(count("*").alias("weight"))
    )
    centres = [tuple(row) for row in points.select("longitude", "latitude").take(k + 1)]
    if len(centres) > k:
        centres = _replace_empty_clusters(
            points, _fit_k_means(points, k, projection, seed), k, projection
        )
    return (
        _assign_zones(points, centres or [(0.0, 0.0)], projection)
        .groupBy("zone.zone_id", "zone.longitude", "zone.latitude")
        .agg(
            F.sum("weight").alias("n_points"),
            expr("sum(weight * zone.squared_km) AS squared_km"),
        )
    )


def _fit_k_means(
    points: DataFrame, k: int, projection: PlanarProjection, seed: int
) -> list[Centre]:
    coords_km = array(
        col("longitude") * projection.km_per_longitude,
        col("latitude") * projection.km_per_latitude,
    )
    features = points.select(array_to_vector(coords_km).alias("features"), "weight")
    # Distant outliers dominate the first k-means|| initialization steps, so use more than the default two.
    model = KMeans(k=k, weightCol="weight", initSteps=4, tol=0.01, seed=seed).fit(
        features
    )
    return [
        (float(x) / projection.km_per_longitude, float(y) / projection.km_per_latitude)
        for x, y in model.clusterCenters()
    ]


def _replace_empty_clusters(
    points: DataFrame, centres: list[Centre], k: int, projection: PlanarProjection
) -> list[Centre]:
    """Drop empty clusters and reseed at the point farthest from its centre until there are ``k`` clusters."""
    while True:
        farthest = F.max(struct("zone.squared_km", "longitude", "latitude"))
        zones = (
            _assign_zones(points, centres, projection)
            .groupBy("zone.longitude", "zone.latitude")
            .agg(farthest)
            .collect()
        )
        centres = [(longitude, latitude) for longitude, latitude, _ in zones]
        squared_km, *farthest_point = max(point for *_, point in zones)
        if len(centres) == k or squared_km == 0:
            return centres
        centres.append(tuple(farthest_point))


def _assign_zones(
    points: DataFrame, centres: list[Centre], projection: PlanarProjection
) -> DataFrame:
    """Add a ``zone`` struct for each point's nearest centre, breaking ties by the lowest zone id."""
    candidates = [
        f"""named_struct(
              'squared_km', pow((longitude - {x!r}D) * {projection.km_per_longitude}D, 2)
                          + pow((latitude - {y!r}D) * {projection.km_per_latitude}D, 2),
              'zone_id', {zone_id}, 'longitude', {x!r}D, 'latitude', {y!r}D)"""
        for zone_id, (x, y) in enumerate(sorted(centres), start=1)
    ]
    return with_computed(
        points, zone=expr(f"array_min(array({', '.join(candidates)}))")
    )
