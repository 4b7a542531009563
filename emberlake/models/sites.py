"""Compute each station area's standby site as the geometric median of its call locations.

The standard iterative algorithm scans the points on each of its many iterations, and converges slowly when the
optimum is a high-volume address. Instead, each scan here aggregates the points into a polar grid centred on the
current site. Rings widen with distance, so the cell count is bounded regardless of the number of points, and
the median of the cells can be computed in a single task. Replacing points with their centroid never increases
the mean distance, so the cells also give a lower bound on the optimum. The search converges when the site's
exact mean distance is within tolerance of that bound.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    count,
    floor,
    hypot,
    log,
    percentile_approx,
)

from emberlake.functions.geo import PlanarProjection
from emberlake.operators.hints import allow_skew_split
from emberlake.operators.records import located
from emberlake.scratch import Scratch, materialize
from emberlake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Cells span 1/160 of a circle, with the same step in log radius. 800 rings cover a micrometre to the whole globe.
_CELL_RADIANS = 2 * math.pi / 160
_MIN_RADIUS_KM = 1e-9
_MAX_ITERATIONS = 8
_SITE_EVALUATION_SCHEMA = """station_area string, n_points long, x double, y double,
                 mean_km double, bound_km double, dx double, dy double"""


def find_median_sites(
    records: DataFrame,
    projection: PlanarProjection = PlanarProjection(),
    tolerance: float = 0.0005,
) -> DataFrame:
    """Find a site per station area whose ``mean_km`` to its calls is within relative ``tolerance`` of the minimum."""
    with Scratch(records.sparkSession, "sites") as scratch:
        points = scratch.keep(
            located(records.where("station_area <> ''"))
            .groupBy("station_area", "longitude", "latitude")
            .agg(count("*").alias("weight"))
        )
        sites = scratch.keep(
            points.groupBy("station_area").agg(
                percentile_approx("longitude", 0.5, 100).alias("x"),
                percentile_approx("latitude", 0.5, 100).alias("y"),
            )
        )
        for _ in range(_MAX_ITERATIONS):
            cells = _aggregate_polar_cells(points, sites, projection)
            evaluated = materialize(
                cells.groupBy("station_area").applyInPandas(
                    _evaluate_site, _SITE_EVALUATION_SCHEMA
                )
            )
            if evaluated.where(
                col("mean_km") > col("bound_km") * (1 + tolerance) + _MIN_RADIUS_KM
            ).isEmpty():
                return evaluated.selectExpr(
                    "station_area",
                    "n_points",
                    "x AS longitude",
                    "y AS latitude",
                    "mean_km",
                )
            sites = evaluated.select(
                "station_area",
                (col("x") + col("dx") / projection.km_per_longitude).alias("x"),
                (col("y") + col("dy") / projection.km_per_latitude).alias("y"),
            )
    raise ArithmeticError(f"the grid is too coarse to prove a tolerance of {tolerance}")


def _aggregate_polar_cells(
    points: DataFrame, sites: DataFrame, projection: PlanarProjection
) -> DataFrame:
    """Compute each polar cell's total weight, centroid relative to the site, and total distance to the site."""
    east = (col("longitude") - col("x")) * projection.km_per_longitude
    north = (col("latitude") - col("y")) * projection.km_per_latitude
    distance = hypot(east, north)
    weight = col("weight")
    ring = floor(log(distance + _MIN_RADIUS_KM) / _CELL_RADIANS)
    sector = floor(atan2(north, east) / _CELL_RADIANS)
    return (
        allow_skew_split(points.join(sites, "station_area"), "station_area")
        .groupBy("station_area", "x", "y", ring.alias("ring"), sector.alias("sector"))
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * east) / F.sum(weight)).alias("east"),
            (F.sum(weight * north) / F.sum(weight)).alias("north"),
            F.sum(weight * distance).alias("total_km"),
        )
    )


def _evaluate_site(cells: pd.DataFrame) -> pd.DataFrame:
    """Return an area's exact mean distance to its site, a lower bound for any site, and the offset to a better site."""
    site, n_points = cells.iloc[0], cells.weight.sum()
    offset, bound = weighted_geometric_median(
        cells[["east", "north"]].to_numpy(), cells.weight.to_numpy() / n_points
    )
    return pd.DataFrame(
        [
            (
                site.station_area,
                n_points,
                site.x,
                site.y,
                cells.total_km.sum() / n_points,
                bound,
                *offset,
            )
        ]
    )


def weighted_geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median of 2D points and a lower bound on the mean distance to it.

    Uses the ellipsoid method: maintain an ellipse containing the optimum, and at each iteration discard the half
    that the subgradient points into. ``weights`` should sum to 1.
    """
    centre = np.zeros(2)
    axes = np.eye(2) * np.hypot(*points.T).max()
    best_point = centre
    best_mean = math.inf
    lower_bound = 0.0
    for _ in range(1000):
        offsets = centre - points
        distances = np.hypot(*offsets.T)
        if (mean := weights @ distances) < best_mean:
            best_point, best_mean = centre, mean
        gradient = axes.T @ ((weights / np.maximum(distances, 1e-300)) @ offsets)
        gradient_norm = np.hypot(*gradient)
        lower_bound = max(lower_bound, mean - gradient_norm)
        if best_mean - lower_bound <= 1e-7 * best_mean:
            break
        direction = gradient / gradient_norm
        centre = centre - axes @ direction / 3
        axes = 2 / math.sqrt(3) * axes + (2 / 3 - 2 / math.sqrt(3)) * np.outer(
            axes @ direction, direction
        )
    return best_point, lower_bound
