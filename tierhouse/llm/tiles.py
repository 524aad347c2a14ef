"""Compare the members of hash buckets in bounded-size tiles, without materializing their pairs.

An *entry* assigns a ``node`` to a ``bucket``. Its ``load`` is the tile capacity it uses, and its
``group`` identifies nodes that are already known to match and need no comparison. An oversized
bucket is split into slices, and each pair of slices is a tile. The slices of a bucket's majority
group are never paired with each other, so the cost of a huge duplicate group is linear in its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, expr, max_by, when

from tierhouse.operators.keyed import lookup_join

PLAN_COLUMNS = ("core", "core_slices", "rest_slices")


def plan_buckets(entries: DataFrame, slice_load: int) -> DataFrame:
    """Return the entries of buckets with multiple groups, joined to their bucket's slicing plan.

    ``core`` is the group with over half the load of an oversized bucket, if there is one. It fills
    ``core_slices`` slices, and all other entries fill ``rest_slices``.
    """
    group_loads = entries.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    bucket_stats = group_loads.groupBy("bucket").agg(
        max_by("group", "load").alias("largest"),
        F.max("load").alias("most"),
        F.sum("load").alias("total"),
    )
    has_core = expr(f"total > {slice_load} AND 2 * most > total")
    core_load = when(has_core, col("most")).otherwise(0)
    plans = bucket_stats.filter("most < total").select(
        "bucket",
        when(has_core, col("largest")).alias("core"),
        ceil(core_load / slice_load).alias("core_slices"),
        ceil((col("total") - core_load) / slice_load).alias("rest_slices"),
    )
    return lookup_join(entries, plans, ["bucket"], "inner")


def assign_tiles(planned_df: DataFrame) -> DataFrame:
    """Replicate entries across tiles, so that each cross-group pair in a bucket shares a tile.

    Adds the key ``tile`` and ``side``, which is 1 or -1 in a two-slice tile and 0 otherwise.
    """
    own_slice = expr(
        """if(group <=> core, rest_slices + pmod(xxhash64(node), core_slices),
                              pmod(xxhash64(node), rest_slices))"""
    )
    other_slices = expr(
        "sequence(0, rest_slices - 1 + if(group <=> core, 0, core_slices))"
    )
    paired_df = planned_df.withColumn("own", own_slice).withColumn(
        "other", explode(other_slices)
    )
    return paired_df.withColumns(
        {
            "tile": expr("xxhash64(bucket, least(own, other), greatest(own, other))"),
            "side": expr("tinyint(sign(own - other))"),
        }
    ).drop("bucket", "load", "own", "other", *PLAN_COLUMNS)


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices on each side of a tile, and a mask of the pairs to compare."""
    side = tile["side"].to_numpy()
    group = tile["group"].to_numpy()
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    pair_mask = group[left, None] != group[right]
    return left, right, pair_mask if side.any() else pair_mask & (left[:, None] < right)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest index in each node's connected component, given the edges (src, dst)."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
