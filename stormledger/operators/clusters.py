"""Spatial clustering of exposure into contiguous areas with accumulation risk from a single storm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.operators.components import with_component
from stormledger.operators.locations import WIND, has_coordinates
from stormledger.workspace import materialize

CELLS_PER_DEGREE = 64


def exposure_clusters(
    locations: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return one row per connected component of occupied grid cells, with its total insured wind value.

    Location rows are aggregated by cell first, so dense areas add no clustering cost. Cells are adjacent
    if they share a corner, and each corner belongs to at most four cells.
    """

    def get_grid_id(row: Column, column: Column) -> Column:
        # Pad the row width so the end of one grid row is not adjacent to the start of the next.
        return row * (360 * cells_per_degree + 3) + column

    row, column = (
        F.floor(F.col(coord_col) * cells_per_degree)
        for coord_col in ("latitude", "longitude")
    )
    # All cells in a 2x2 block are adjacent, so each block starts as a single graph node.
    block_id = get_grid_id(F.floor(row / 2), F.floor(column / 2))
    cells = materialize(
        locations.filter(has_coordinates())
        .groupBy(get_grid_id(row, column).alias("cell"), block_id.alias("node"))
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.count("*").alias("line_count"),
            F.sum(WIND.insured_value).alias("wind_value"),
        )
    )
    corners = F.array(
        *(
            F.col("cell") + get_grid_id(F.lit(dy), F.lit(dx))
            for dy in (0, 1)
            for dx in (0, 1)
        )
    )
    edges = (
        cells.select("node", F.explode(corners).alias("corner"))
        .groupBy("corner")
        .agg(F.collect_set("node").alias("nodes"))
        .select(
            F.array_min("nodes").alias("node"), F.explode("nodes").alias("neighbour")
        )
    )
    return (
        with_component(cells, "node", edges)
        .groupBy("component")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            F.count("*").alias("cell_count"),
            F.sum("line_count").alias("line_count"),
            F.sum("wind_value").alias("wind_value"),
        )
        .drop("component")
    )
