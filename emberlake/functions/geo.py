"""Geospatial helpers for coordinates, grid cells and distances."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, get

CELLS_PER_DEGREE = 512


@dataclass(frozen=True)
class PlanarProjection:
    """A city-scale planar projection in kilometres per degree. Defaults assume a latitude of about 31 degrees."""

    km_per_longitude: float = 95.1
    km_per_latitude: float = 111.2


def coordinate(index: int) -> Column:
    """Return a record's longitude (0) or latitude (1) as a string, or null if the element is missing."""
    return get("point.coordinates", index)


def grid_cell_index(
    coordinate_column: str, cells_per_degree: int = CELLS_PER_DEGREE
) -> Column:
    """Return the grid column or row index for a coordinate in degrees."""
    return floor(col(coordinate_column) * cells_per_degree).cast("int")
