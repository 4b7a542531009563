"""Call density and hotspot reports on a 1/512-degree grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    min_by,
)

from emberlake.functions.geo import CELLS_PER_DEGREE, grid_cell_index
from emberlake.functions.text import is_fire
from emberlake.functions.times import period_start
from emberlake.operators.components import connected_components
from emberlake.operators.records import located
from emberlake.schema import DAY
from emberlake.scratch import materialize

# Cell IDs are column-major, with a padded stride so the end of one column is never adjacent to the start of the next.
_COLUMN_STEP = 360 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = (1, _COLUMN_STEP - 1, _COLUMN_STEP, _COLUMN_STEP + 1)


def _with_grid_cells(records: DataFrame) -> DataFrame:
    return located(records).withColumns(
        {"cell_x": grid_cell_index("longitude"), "cell_y": grid_cell_index("latitude")}
    )


def build_density_grid(records: DataFrame) -> DataFrame:
    """Return the row count, fire count and mean coordinates per month and grid cell."""
    return (
        _with_grid_cells(records)
        .groupBy(period_start(DAY, "month").alias("month_start"), "cell_x", "cell_y")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_fire()).alias("n_fires"),
            avg("longitude").alias("mean_longitude"),
            avg("latitude").alias("mean_latitude"),
        )
    )


def find_hotspots(records: DataFrame) -> DataFrame:
    """Return cells with above-average row counts, clustered into regions of cells that share a side or corner.

    Each region is identified by the coordinates of its cell with the lowest ID.
    """
    cells = materialize(
        _with_grid_cells(records)
        .groupBy("cell_x", "cell_y")
        .agg(count("*").alias("n_rows"))
    )
    floored_mean = cells.agg(expr("sum(n_rows) DIV count(*)")).scalar()
    dense_cells = cells.filter(col("n_rows") > floored_mean).withColumn(
        "node", expr(f"cell_x * {_COLUMN_STEP}L + cell_y")
    )

    neighbours = explode(
        array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select(col("node").alias("a"), neighbours.alias("b")).join(
        dense_cells.selectExpr("node AS b"), "b"
    )
    labelled_cells = dense_cells.join(connected_components(edges), "node", "left")
    labelled_cells = labelled_cells.withColumn("region", coalesce("component", "node"))
    regions = labelled_cells.groupBy("region").agg(
        min_by("cell_x", "node").alias("region_x"),
        min_by("cell_y", "node").alias("region_y"),
        count("*").alias("region_cells"),
        F.sum("n_rows").alias("region_rows"),
    )
    return labelled_cells.join(materialize(regions), "region").drop(
        "node", "component", "region"
    )
