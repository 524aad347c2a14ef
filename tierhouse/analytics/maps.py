"""Geospatial reports on listings. Rows without valid coordinates are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from tierhouse.functions.geo import (
    LATITUDE,
    LONGITUDE,
    distance_km,
    has_valid_coordinates,
    position,
)
from tierhouse.listings import COORDINATES, KEY, LOCATION_COLUMNS
from tierhouse.operators.components import connected_components
from tierhouse.operators.keyed import has_hot_key, lookup_join
from tierhouse.operators.proximity import (
    find_edges_within_radius,
    find_nearest_neighbour,
)
from tierhouse.operators.running import exact_percentiles


def get_valid_points(silver: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates for each id."""
    return (
        silver.filter(isnotnull(KEY) & has_valid_coordinates())
        .select(KEY, *COORDINATES)
        .distinct()
    )


def compute_grid_density(
    silver: DataFrame, cells_per_degree: Sequence[int] = (1, 4, 16)
) -> DataFrame:
    """Compute the listing count and most frequent type per grid cell at each resolution."""
    resolution = col("cells_per_degree")
    brewery_type = col("brewery_type")
    type_counts = (
        silver.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            resolution,
            floor(col(LATITUDE) * resolution).cast("int").alias("cell_y"),
            floor(col(LONGITUDE) * resolution).cast("int").alias("cell_x"),
            brewery_type,
        )
        .count()
    )
    top_type = min_by(
        brewery_type,
        when(brewery_type.isNotNull(), struct(-col("count"), brewery_type)),
    )
    return type_counts.groupBy(resolution, "cell_y", "cell_x").agg(
        F.sum("count").alias("listings"), top_type.alias("top_type")
    )


def find_nearest_listings(silver: DataFrame, radius_km: float = 25.0) -> DataFrame:
    """Find the nearest other id within ``radius_km``, if any, for each id and position."""
    nearest = find_nearest_neighbour(get_valid_points(silver), KEY, radius_km)
    return nearest.withColumnRenamed("nearest", "nearest_id")


def districts(
    silver: DataFrame, radius_km: float = 0.2, min_size: int = 3
) -> DataFrame:
    """Link ids within ``radius_km`` and return connected components of ``min_size`` or more ids."""
    return (
        connected_components(
            find_edges_within_radius(get_valid_points(silver), KEY, radius_km)
        )
        .filter(col("size") >= min_size)
        .withColumnsRenamed(
            {"node": KEY, "component": "district_id", "size": "district_size"}
        )
    )


def flag_location_outliers(
    silver: DataFrame, max_distance_km: float = 200.0, min_points: int = 3
) -> DataFrame:
    """Compute each listing's distance from its city's median position and flag outliers.

    The median is used because the outliers being detected (swapped or sign-flipped coordinates)
    would skew a mean. Cities with fewer than ``min_points`` points have no reliable centre and
    are excluded.
    """
    points = (
        silver.filter(has_valid_coordinates())
        .select(KEY, *LOCATION_COLUMNS, *COORDINATES)
        .dropna()
        .distinct()
    )
    axis_values = points.unpivot(
        list(LOCATION_COLUMNS), list(COORDINATES), "axis", "degrees"
    )
    is_skewed = has_hot_key(silver, LOCATION_COLUMNS)
    medians = exact_percentiles(
        axis_values, [*LOCATION_COLUMNS, "axis"], "degrees", {"median": 50}, is_skewed
    )
    centre = struct(
        *(
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in COORDINATES
        )
    )
    centres = (
        medians.filter(col("count") >= min_points)
        .groupBy(*LOCATION_COLUMNS)
        .agg(centre.alias("centre"))
    )
    return (
        lookup_join(points, centres, LOCATION_COLUMNS, "inner")
        .select(
            *points.columns, distance_km(position(), col("centre")).alias("distance_km")
        )
        .withColumn("misplaced", col("distance_km") > max_distance_km)
    )
