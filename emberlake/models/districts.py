"""District imputation from coordinates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, min_by, struct, when

from emberlake.operators.records import located
from emberlake.schema import DAY, DISTRICT
from emberlake.scratch import Scratch, materialize

# Level 0 cells are about 50 metres wide. Level n cells are 2**n times as wide; one top-level cell covers the globe.
_GRID_CELLS_PER_DEGREE = 2048
_GRID_LEVELS = (0, 1, 2, 3, 4, 5, 7, 10, 20)
_GRID_CELL_KEYS = ["level", "square_x", "square_y"]


def impute_districts(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict the district of each geolocated record that has no district or is not dated before ``cutoff``.

    The remaining records are counted by district on a hierarchical grid. Each location gets the most frequent district
    in the smallest enclosing cell that has labelled records. This approximates a nearest-neighbour vote without
    pairwise comparisons, and is computed per cell rather than per record.
    """
    gridded = located(records).withColumns(
        {
            "x": floor((col("longitude") + 180) * _GRID_CELLS_PER_DEGREE),
            "y": floor((col("latitude") + 90) * _GRID_CELLS_PER_DEGREE),
            "vote": when(col(DAY) < cutoff, col(DISTRICT)),
        }
    )
    with Scratch(records.sparkSession, "districts") as scratch:
        cell_counts = scratch.keep(gridded.groupBy("x", "y", "vote").count()).select(
            "*", _enclosing_grid_cells()
        )
        top_districts = (
            cell_counts.filter("vote IS NOT NULL")
            .groupBy(*_GRID_CELL_KEYS, "vote")
            .agg(F.sum("count").alias("votes"))
            .groupBy(_GRID_CELL_KEYS)
            .agg(F.min(struct(-col("votes"), "vote")).vote.alias("winner"))
        )
        predictions = materialize(
            cell_counts.filter("vote IS NULL")
            .join(scratch.keep(top_districts), _GRID_CELL_KEYS)
            .groupBy("x", "y")
            .agg(min_by("winner", "level").alias("predicted_district"))
        )
    return (
        gridded.filter("vote IS NULL")
        .join(predictions, ["x", "y"], "left")
        .select(
            "id",
            "longitude",
            "latitude",
            col(DISTRICT).alias("known_district"),
            "predicted_district",
        )
    )


def _enclosing_grid_cells() -> Column:
    cell_exprs = ", ".join(
        f"{level}, x >> {level}, y >> {level}" for level in _GRID_LEVELS
    )
    return expr(f"stack({len(_GRID_LEVELS)}, {cell_exprs})").alias(*_GRID_CELL_KEYS)
