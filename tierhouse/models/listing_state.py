"""Predict a listing's state from the states of nearby listings.

The model is a multi-resolution spatial grid that stores the most common state in each cell.
A position takes its state from the finest non-empty cells around it. This approximates a
nearest-neighbour search, but needs only counts and lookups regardless of listing density.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tierhouse.functions.geo import AXES, EARTH_RADIUS_KM, to_cartesian, grid_cell
from tierhouse.listings import COORDINATES
from tierhouse.operators.keyed import lookup_join

# Cell sizes range from 1 km up to a single cell covering the whole earth.
_CELL_SIZES_KM = [4.0**level for level in range(8)]

# Each grid is replicated at these offsets, in fractions of the cell size, so that a position near
# the boundary of one cell is well inside another.
_GRID_OFFSETS = [0.0, 1 / 3, 2 / 3]


def predict_states(train_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``predicted_state``, which is null only if there is no training data."""
    state_counts = (
        _explode_grid_cells(train_df.select(*COORDINATES, "state"))
        .groupBy("cell", "state")
        .agg(count("*").alias("votes"), *(avg(axis).alias(axis) for axis in AXES))
    )
    top_state = min_by(struct("state", *AXES), struct(-col("votes"), "state"))
    model = state_counts.groupBy("cell").agg(top_state.alias("winner"))

    squared_distance = sum(F.pow(col(axis) - col("winner")[axis], 2) for axis in AXES)
    nearest_state = F.min(struct(squared_distance.cast("float"), "winner.state"))[
        "state"
    ]
    positions = _explode_grid_cells(listings.select(*COORDINATES).distinct())
    predictions = (
        lookup_join(positions, model.hint("merge"), ["cell"], "inner")
        .groupBy(*COORDINATES)
        .agg(nearest_state.alias("predicted_state"))
    )
    return lookup_join(listings, predictions, COORDINATES)


def _explode_grid_cells(df: DataFrame) -> DataFrame:
    """Explode each row into one row per grid, with the ``cell`` that contains it."""
    cell_size, offset = col("side"), col("shift")
    # Moving the origin outside the earth lets the coarsest unshifted cell cover all of it.
    cell = grid_cell(cell_size, EARTH_RADIUS_KM + offset * cell_size)
    return (
        df.withColumns(to_cartesian())
        .withColumn("side", explode(lit(_CELL_SIZES_KM)))
        .withColumn("shift", explode(lit(_GRID_OFFSETS)))
        .withColumn("cell", xxhash64(cell_size, offset, cell))
    )
