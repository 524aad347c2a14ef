"""Bulk point-in-time lookups against a history table whose versions may overlap.

Joining on the key would pair every lookup time of a key with every one of its versions. Instead,
each key's lookup times are indexed, which turns each version into an index range. The range is
split into aligned power-of-two blocks, as in a segment tree, and a lookup probes only the one
block per level that contains it. A key with a single lookup time has a single block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    desc,
    explode,
    expr,
    isnull,
    length,
    lit,
    sequence,
    when,
)

from tierhouse.operators.history import END, START, is_open
from tierhouse.operators.keyed import repartition_unless_skewed, lookup_join
from tierhouse.operators.running import (
    min_before,
    sum_before,
    sum_overall,
    with_window_aggregates,
)
from tierhouse.runtime import materialize


def point_in_time_lookup(
    lookups: DataFrame, history: DataFrame, key: str, time_col: str, hot: bool = True
) -> DataFrame:
    """Look up each distinct non-null key and time of ``lookups`` in ``history``, one row each.

    ``valid_start`` is the latest start among the versions valid at that time. ``later_starts``
    counts the distinct starts after that time, and ``next_start`` is the earliest of them.
    """
    is_lookup = isnull(START)
    is_start = col("is_start")
    # Sort by descending time. A start or end exactly at the lookup time has already taken effect.
    timeline = materialize(
        with_window_aggregates(
            _build_events(lookups, history, key, time_col, hot),
            [key],
            [desc(time_col), asc_nulls_first(START)],
            hot,
            number=sum_before(is_lookup.cast("int")),
            moments=sum_overall(is_lookup.cast("int")),
            later_starts=sum_before(is_start.cast("int")),
            next_start=min_before(when(is_start, col(time_col))),
        )
    )
    probes = (
        timeline.filter(is_lookup)
        .withColumn("level", _explode_powers_of_two(col("moments")))
        .withColumn("block", expr("shiftright(number, level)"))
    )
    blocks = _max_start_per_block(
        repartition_unless_skewed(timeline.filter(~is_lookup), [key], hot), key
    )
    return (
        lookup_join(probes, blocks, [key, "level", "block"])
        .groupBy(key, time_col, "later_starts", "next_start")
        .agg(F.max("valid_start").alias("valid_start"))
    )


def _build_events(
    lookups: DataFrame, history: DataFrame, key: str, time_col: str, hot: bool
) -> DataFrame:
    """Return an event for each lookup time, each version start and that start's latest end.

    Start and end events carry the version's start time.
    """
    versions = history.select(key, START, END)
    combined = versions.unionByName(
        lookups.select(key, time_col), allowMissingColumns=True
    )
    events_expr = f"stack(3, true, {START}, false, {END}, NULL, {time_col}) AS (is_start, {time_col})"
    return (
        repartition_unless_skewed(combined.dropna(subset=key), [key], hot)
        .groupBy(key, START, time_col)
        .agg(when(~bool_or(is_open()), F.max(END)).alias(END))
        .selectExpr(key, START, events_expr)
        .dropna(subset=time_col)
    )


def _max_start_per_block(boundaries: DataFrame, key: str) -> DataFrame:
    """Return the latest start among the versions that fully cover each block of lookup times."""
    ranges = (
        boundaries.groupBy(key, START)
        .agg(
            expr("max(if(is_start, 0, number)) AS first"),
            expr("max(if(is_start, number, 0)) AS stop"),
        )
        .filter("first < stop")
    )
    # Only the first and last full block per level are needed; larger blocks cover the middle.
    first_block = expr("shiftright(first - 1, level) + 1")
    last_block = expr("shiftright(stop, level) - 1")
    return (
        ranges.withColumn("level", _explode_powers_of_two(expr("stop - first")))
        .filter(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(key, "level", "block")
        .agg(F.max(START).alias("valid_start"))
    )


def _explode_powers_of_two(size: Column) -> Column:
    """Emit one row per exponent n with 2**n <= ``size``, which must be positive."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))
