"""Approximate feed aggregations that shuffle small, mergeable sketches instead of raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    to_json,
    xxhash64,
)

from tierhouse.listings import BATCH_TS, KEY, LOCATION_COLUMNS, cleaned

# 2^14 registers give a standard error of about 0.8%.
_HLL_LOG_REGISTERS = 14

# Sketches are pre-merged in this many groups, so no single task merges one sketch per input split.
_MERGE_GROUPS = 256


def estimate_distinct_ids(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids per country and snapshot.

    A null snapshot marks the country's total across all snapshots.
    """
    # Hash the ids because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64(KEY), _HLL_LOG_REGISTERS)
    return (
        feed.filter(isnotnull(KEY))
        .groupBy(*cleaned("country"), BATCH_TS)
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupingSets([["country", BATCH_TS], ["country"]], "country", BATCH_TS)
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_ids"),
        )
    )


def find_frequent_cities(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find cities that account for at least ``min_share`` of the rows with a non-null location.

    The frequent-items sketch is sized to keep its error below a quarter of ``min_share``, and the
    reporting threshold is three quarters of ``min_share``. Every qualifying city is returned.
    False positives are possible, but never below half of ``min_share``.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    locations = feed.dropna(subset=list(LOCATION_COLUMNS)).select(
        to_json(array(*cleaned(*LOCATION_COLUMNS))).alias("place"),
        pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
    )
    merged = (
        locations.groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(place, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so an empty feed yields no groups; combining zero sketches fails.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
    )
    location = from_json("item", "array<string>")
    return (
        merged.select("n", inline(expr(f"approx_top_k_estimate(sketch, {top_k})")))
        .filter(col("count") >= 0.75 * min_share * col("n"))
        .select(
            *(
                location[index].alias(name)
                for index, name in enumerate(LOCATION_COLUMNS)
            ),
            col("count").alias("approx_rows"),
        )
    )
