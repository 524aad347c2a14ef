"""Cluster geographic positions into market areas, using spherical k-means.

Most iterations run on a coarse grid of weighted cells, whose size does not depend on the
number of listings. A few passes over the actual positions then refine the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, desc, get, lit

from tierhouse.errors import JobError
from tierhouse.functions.geo import AXES, EARTH_RADIUS_KM, to_cartesian, grid_cell
from tierhouse.listings import COORDINATES
from tierhouse.runtime import materialize

_COARSE_CELL_KM = 25.0
_MAX_ITERATIONS = 200
_SEED = 1


def assign_areas(
    points: DataFrame, num_areas: int = 20, tolerance_km: float = 10.0
) -> DataFrame:
    """Add ``area``, ``centre_latitude`` and ``centre_longitude``.

    No area is empty, each point belongs to its nearest centre, and each centre is within the
    tolerance of the spherical mean of its points. With at most ``num_areas`` distinct positions,
    each becomes its own area.
    """
    cartesian_df = materialize(points.withColumns(to_cartesian()))
    positions = (
        cartesian_df.select(*COORDINATES).distinct().limit(num_areas + 1).collect()
    )
    if len(positions) <= num_areas:
        return _assign_area_per_position(points, sorted(map(list, positions)))

    centres = _refine_centres(
        cartesian_df,
        _initialize_centres(cartesian_df, num_areas),
        num_areas,
        tolerance_km,
    )
    latitudes = np.degrees(
        np.arctan2(centres[:, 2], np.hypot(centres[:, 0], centres[:, 1]))
    )
    longitudes = np.degrees(np.arctan2(centres[:, 1], centres[:, 0]))
    return _assign_nearest_centre(cartesian_df, centres).select(
        *points.columns,
        "area",
        get(lit(latitudes), "area").alias("centre_latitude"),
        get(lit(longitudes), "area").alias("centre_longitude"),
    )


def _assign_area_per_position(
    points: DataFrame, positions: list[list[float]]
) -> DataFrame:
    positions_array = lit(positions).cast("array<array<double>>")
    area = (array_position(positions_array, array(*COORDINATES)) - 1).cast("int")
    centre_columns = {f"centre_{name}": col(name) for name in COORDINATES}
    return points.withColumns({"area": area, **centre_columns})


def _initialize_centres(cartesian_df: DataFrame, num_areas: int) -> np.ndarray:
    """Return initial centres; fewer than ``num_areas`` if the points occupy too few cells."""
    cells = materialize(
        cartesian_df.groupBy(grid_cell(_COARSE_CELL_KM)).agg(
            array(*map(avg, AXES)).alias("middle"), count("*").alias("weight")
        )
    )
    centres = [cell.middle for cell in cells.take(num_areas + 1)]
    if len(centres) > num_areas > 1:
        kmeans = KMeans(k=num_areas, weightCol="weight", tol=1.0, seed=_SEED)
        model = kmeans.fit(cells.withColumn("features", array_to_vector(col("middle"))))
        centres = model.clusterCenters()
    return _project_to_surface(np.array(centres[:num_areas]))


def _refine_centres(
    cartesian_df: DataFrame, centres: np.ndarray, num_areas: int, tolerance_km: float
) -> np.ndarray:
    """Move each centre to the mean of its points until all converge within ``tolerance_km``."""
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_nearest_centre(cartesian_df, centres)
        sums = np.array(sorted(assigned_df.groupBy("area").sum(*AXES).collect()))
        means = _project_to_surface(sums[:, 1:])
        if num_empty := num_areas - len(means):
            # Reseed empty clusters at the positions farthest from their nearest centre.
            candidates = assigned_df.select("squared_distance", *AXES).distinct()
            seeds = (
                candidates.orderBy(desc("squared_distance"), *AXES)
                .limit(num_empty)
                .collect()
            )
            means = np.vstack([means, np.array(seeds)[:, 1:]])
        elif np.linalg.norm(means - centres, axis=1).max() <= tolerance_km:
            return centres
        centres = means
    raise JobError(
        f"{num_areas} market areas did not settle within {_MAX_ITERATIONS} passes"
    )


def _assign_nearest_centre(cartesian_df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre as ``area``. Euclidean and great-circle distances rank identically."""
    distance_exprs = (
        " + ".join(f"pow({axis} - {value!r}D, 2)" for axis, value in zip(AXES, centre))
        for centre in centres.tolist()
    )
    return (
        cartesian_df.selectExpr("*", f"array({', '.join(distance_exprs)}) AS distances")
        .selectExpr("*", "array_min(distances) AS squared_distance")
        .selectExpr("*", "int(array_position(distances, squared_distance) - 1) AS area")
    )


def _project_to_surface(vectors: np.ndarray) -> np.ndarray:
    return EARTH_RADIUS_KM * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
