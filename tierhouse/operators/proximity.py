"""Exact spatial searches whose cost per point does not grow with point density.

A fixed grid compares all points in a cell pairwise, which is quadratic in dense areas.
The two searches here avoid that in different ways. Both take distinct rows of a key,
``latitude`` and ``longitude``.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    least,
    lit,
    log,
    nullif,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tierhouse.functions.geo import (
    AXES,
    LATITUDE,
    LONGITUDE,
    to_cartesian,
    arc_to_chord_km,
    z_order_index,
    distance_km,
    grid_cell,
    position,
)
from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import (
    materialize,
    materialize_as_parquet,
    materialize_and_measure,
)

_LOCATION_COLUMNS = (LATITUDE, LONGITUDE)

# Added to every search radius, to cover floating-point error.
_MARGIN_KM = 1e-6

# Cell size ratio between consecutive grid levels of the nearest-neighbour search.
_GRID_RATIO = 4.0

# Cells with at most this many locations are compared by brute force.
_SPARSE_CELL_THRESHOLD = 32


def find_nearest_neighbour(
    points: DataFrame, key: str, radius_km: float, dense_cell_threshold: int = 512
) -> DataFrame:
    """Add ``nearest`` and ``distance_km`` for the closest point of another key within a radius.

    Ties go to the smallest key. Co-located points match each other without a search. Every other
    point takes an upper bound from its neighbours on a Z-order curve and searches the finest grid
    that bound allows, which keeps the candidate set small in both dense and sparse areas.

    Many locations can share a cell and still be far from their matches only if they have the same
    key. Above ``dense_cell_threshold`` locations per cell, they are searched on successively finer
    grids. The threshold affects only performance.
    """
    locations = materialize(
        _with_search_radius(_distinct_locations(points, key), radius_km)
    )
    matches = locations.join(
        _search_nearest(locations, radius_km, dense_cell_threshold),
        list(_LOCATION_COLUMNS),
        "left",
    )
    is_colocated = isnotnull("second")
    colocated_key = when(col(key) == col("first"), col("second")).otherwise(
        col("first")
    )
    return lookup_join(points, matches, _LOCATION_COLUMNS).select(
        *points.columns,
        when(is_colocated, colocated_key).otherwise(col("best.key")).alias("nearest"),
        when(is_colocated, 0.0).otherwise(col("best.distance_km")).alias("distance_km"),
    )


def _distinct_locations(points: DataFrame, key: str) -> DataFrame:
    """Return each location with its two smallest keys, the only ones a search can return."""
    key_rank = row_number().over(Window.partitionBy(*_LOCATION_COLUMNS).orderBy(key))
    return (
        points.withColumn("place", key_rank)
        .filter(col("place") <= 2)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.min(key).alias("first"), nullif(F.max(key), F.min(key)).alias("second"))
    )


def _with_search_radius(locations: DataFrame, radius_km: float) -> DataFrame:
    """Add ``reach``, an upper bound on the match distance, and ``side``, the grid cell size."""
    z_ordered = (
        locations.withColumn("index", z_order_index())
        .repartitionByRange("index")
        .withColumn("slice", spark_partition_id())
    )
    bounds = []
    for direction in (asc, desc):
        window = Window.partitionBy("slice").orderBy(
            *map(direction, ("index", *_LOCATION_COLUMNS))
        )
        key_changed = lag("first").over(window) != col("first")
        last_other_position = last(
            when(key_changed, lag(position()).over(window)), ignorenulls=True
        )
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        bounds.append(distance_km(position(), last_other_position.over(running_window)))
    cell_size = F.pow(_GRID_RATIO, ceil(log(_GRID_RATIO, 2 * col("reach"))))
    return z_ordered.select(
        *locations.columns, (least(*bounds, lit(radius_km)) + _MARGIN_KM).alias("reach")
    ).withColumn("side", cell_size)


def _search_nearest(
    locations: DataFrame, radius_km: float, dense_cell_threshold: int
) -> DataFrame:
    """Find the ``best`` distance and key for each single-key location that has a neighbour."""
    locations = locations.withColumns(to_cartesian())
    bucket = xxhash64("side", grid_cell(col("side")))
    query_points = locations.filter(isnull("second")).select(
        col("first").alias("asker"),
        *_LOCATION_COLUMNS,
        *AXES,
        "reach",
        "side",
        bucket.alias("home"),
    )
    # Safe to collect: one value per grid level between the margin and the radius, about a dozen.
    cell_sizes = [row.side for row in query_points.select("side").distinct().collect()]
    locations_by_grid = locations.withColumn(
        "side", explode(lit(cell_sizes).cast("array<double>"))
    )

    dense_cells = materialize_and_measure(
        query_points.groupBy("home").count().filter(col("count") > dense_cell_threshold)
    )
    sparse_queries = query_points.join(dense_cells.join_side, "home", "left_anti")
    probes = _explode_nearby_cells(sparse_queries, col("reach"), col("side"))
    pairs = _join_candidates(
        probes.withColumn("near", xxhash64("side", "near")), locations_by_grid, bucket
    )
    if dense_cells.count:
        dense_queries = query_points.join(dense_cells.join_side, "home", "left_semi")
        pairs = reduce(
            DataFrame.union,
            _search_finer_grids(dense_queries, locations, max(cell_sizes)),
            pairs,
        )
    return (
        pairs.filter(col("distance_km") <= radius_km)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.min(struct("distance_km", "key")).alias("best"))
    )


def _join_candidates(
    probes: DataFrame, locations: DataFrame, cell: Column
) -> DataFrame:
    """Return each probe's distance to other keys' locations in cell ``near``, up to ``reach``."""
    candidates = locations.select(
        cell.alias("near"), position().alias("there"), "first", "second"
    )
    return (
        probes.join(candidates.hint("merge"), "near")
        .withColumn("key", expr("if(first != asker, first, second)"))
        .withColumn("distance_km", distance_km(position(), col("there")))
        .filter("key IS NOT NULL AND distance_km <= reach")
        .select(*_LOCATION_COLUMNS, "distance_km", "key")
    )


def _search_finer_grids(
    query_points: DataFrame, locations: DataFrame, cell_size: float
) -> Iterator[DataFrame]:
    """Search successively finer grids, yielding a cell's candidates once it is sparse.

    A sample location from each cell bounds the match distance, and cells beyond it are pruned.
    """
    point, box = struct(*AXES), col("box")
    sample = expr(
        "CASE WHEN least.key != asker THEN least WHEN most.key != asker THEN most END"
    )
    box_distance = _min_box_distance(
        struct(point.alias("low"), point.alias("high")), box
    )
    probes = _explode_nearby_cells(query_points, col("reach"), lit(cell_size))
    while True:
        subcells = locations.groupBy(
            grid_cell(cell_size).alias("near"),
            grid_cell(cell_size / _GRID_RATIO).alias("part"),
        ).agg(
            struct(*_bounding_box_aggregates()).alias("box"),
            F.min(struct(col("first").alias("key"), *AXES)).alias("least"),
            F.max(struct(coalesce("second", "first").alias("key"), *AXES)).alias(
                "most"
            ),
        )
        cell_size = cell_size / _GRID_RATIO
        subcells = materialize_and_measure(subcells).join_side
        upper_bound = (F.min(_euclidean_distance(point, sample)) + _MARGIN_KM).alias(
            "bound"
        )
        bounds = (
            probes.join(subcells, "near").groupBy(*_LOCATION_COLUMNS).agg(upper_bound)
        )
        needs_split = (box["spots"] > _SPARSE_CELL_THRESHOLD) & lit(
            cell_size > _MARGIN_KM
        )
        candidate_cells = materialize_and_measure(
            probes.join(bounds.hint("merge"), list(_LOCATION_COLUMNS))
            .join(subcells, "near")
            .filter(sample.isNotNull() & (box_distance <= least("bound", "reach")))
            .select(
                *query_points.columns,
                col("part").alias("near"),
                needs_split.alias("full"),
            ),
            counting=col("full"),
        )
        yield _join_candidates(
            candidate_cells.rows.filter(~col("full")), locations, grid_cell(cell_size)
        )
        if not candidate_cells.count:
            return
        probes = materialize_as_parquet(candidate_cells.rows.filter(col("full")))


def find_edges_within_radius(
    points: DataFrame, key: str, radius_km: float
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as the full radius graph.

    There are only a few edges per point. Cells are small enough that all their points are within
    the radius of each other, so they link to the cell's smallest key without a distance check.
    Two nearby cells then need just one edge, if any two of their points are close enough.
    """
    max_distance = arc_to_chord_km(radius_km)
    cell_size = max_distance / math.sqrt(3) * (1 - 1e-6)
    cartesian_points = points.withColumns(to_cartesian())
    locations = materialize(
        cartesian_points.groupBy(*AXES).agg(F.min(key).alias("anchor"))
    )
    cells = materialize(_summarize_cells(locations, cell_size))
    members = lookup_join(
        cartesian_points.withColumn("cell", grid_cell(cell_size)),
        cells,
        ["cell"],
        "inner",
    )
    intra_cell_edges = members.select(col(key).alias("a"), col("anchor").alias("b"))
    return reduce(
        DataFrame.union,
        _find_edges_between_cells(locations, cells, cell_size, max_distance),
        intra_cell_edges,
    )


def _summarize_cells(locations: DataFrame, cell_size: float) -> DataFrame:
    """Return each non-empty grid cell with a sample location and a bounding ``box`` summary."""
    grouped = locations.groupBy(grid_cell(cell_size).alias("cell")).agg(
        F.min(struct("anchor", *AXES)).alias("sample"), *_bounding_box_aggregates()
    )
    box = struct("cell", *(f"sample.{axis}" for axis in AXES), "spots", "low", "high")
    return grouped.select("cell", "sample.*", box.alias("box"))


def _bounding_box_aggregates() -> list[Column]:
    """Return aggregates for a cell's location count (``spots``) and bounding box corners."""
    return [
        count("*").alias("spots"),
        struct(*(F.min(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in AXES)).alias("high"),
    ]


def _find_edges_between_cells(
    locations: DataFrame, cells: DataFrame, cell_size: float, max_distance: float
) -> list[DataFrame]:
    """Find edges between nearby cells using samples, bounding boxes and subdivision.

    Samples within range confirm an edge, and boxes out of range rule one out. Remaining pairs are
    compared by brute force if either cell is sparse, and otherwise retried at half the cell size.
    """
    left, right = col("here"), col("there")
    boxes_in_range = _min_box_distance(left, right) <= max_distance
    in_range = _euclidean_distance(left, right) <= max_distance
    is_sparse = least(left["spots"], right["spots"]) <= _SPARSE_CELL_THRESHOLD

    edges = []
    pairs = _find_nearby_cell_pairs(cells, reach=max_distance + 2 * cell_size)
    for current_size in (cell_size / 2**depth for depth in itertools.count()):
        unresolved = materialize_and_measure(
            pairs.filter(boxes_in_range), counting=~in_range & ~is_sparse
        )
        pairs = unresolved.rows
        confirmed_edges = pairs.filter(in_range).select("a", "b")
        parent_cell = grid_cell(current_size).alias("whole")
        cell_locations = locations.select(parent_cell, struct(*AXES).alias("part"))
        location_pairs = _expand_to_subcells(
            pairs.filter(~in_range & is_sparse), cell_locations
        )
        edges += [confirmed_edges, location_pairs.filter(in_range).select("a", "b")]
        if not unresolved.count:
            return edges

        dense_pairs = pairs.filter(~in_range & ~is_sparse)
        subcells = _summarize_cells(locations, current_size / 2).select(
            parent_cell, col("box").alias("part")
        )
        pairs = _expand_to_subcells(
            dense_pairs.join(confirmed_edges, ["a", "b"], "left_anti"), subcells
        )


def _find_nearby_cell_pairs(cells: DataFrame, reach: float) -> DataFrame:
    """Return pairs of cells that share a block. Grid geometry bounds the cells per block."""
    block_size = 3 * reach
    probes = _explode_nearby_cells(cells, lit(reach), lit(block_size))
    return (
        probes.select("near", col("anchor").alias("a"), col("box").alias("here"))
        .hint("merge")
        .join(
            cells.select(
                grid_cell(block_size).alias("near"),
                col("anchor").alias("b"),
                col("box").alias("there"),
            ),
            "near",
        )
        .filter(col("a") < col("b"))
        .drop("near")
    )


def _expand_to_subcells(pairs: DataFrame, subcells: DataFrame) -> DataFrame:
    """Expand each pair of cells (``here``, ``there``) into all pairs of their subcells."""
    for cell_col in ("here", "there"):
        joined = pairs.withColumn("whole", col(cell_col)["cell"]).join(
            subcells, "whole"
        )
        pairs = joined.withColumn(cell_col, col("part")).drop("whole", "part")
    return pairs


def _explode_nearby_cells(df: DataFrame, reach: Column, cell_size: Column) -> DataFrame:
    """Explode each row into one row per grid cell (``near``) within ``reach`` on every axis."""
    low = grid_cell(cell_size, -reach)
    high = grid_cell(cell_size, reach)
    exploded = df
    for axis in AXES:
        exploded = exploded.withColumn(
            f"near_{axis}", explode(sequence(low[axis], high[axis]))
        )
    nearby_cell = struct(*(col(f"near_{axis}").alias(axis) for axis in AXES))
    return exploded.select(*df.columns, nearby_cell.alias("near"))


def _euclidean_distance(left: Column, right: Column) -> Column:
    return sqrt(sum(F.pow(left[axis] - right[axis], 2) for axis in AXES))


def _min_box_distance(left: Column, right: Column) -> Column:
    """Return the minimum distance between two bounding boxes."""
    gaps = (
        greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            lit(0),
        )
        for axis in AXES
    )
    return sqrt(sum(F.pow(gap, 2) for gap in gaps))
