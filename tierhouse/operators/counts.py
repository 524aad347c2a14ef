"""Grouped, rolled-up and incremental row counts by dimension. Nulls form their own group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    when,
    zeroifnull,
)

COUNT = "count"


def count_by(
    df: DataFrame, dimensions: Sequence[str], measure: str = COUNT
) -> DataFrame:
    """Count rows for each combination of dimension values."""
    return df.groupBy(*dimensions).agg(count("*").alias(measure))


def sum_where(condition: Column, measure: str = COUNT) -> Column:
    """Return an aggregate that sums ``measure`` where ``condition`` holds; 0 if nothing matches."""
    return zeroifnull(F.sum(when(condition, col(measure))))


def roll_up(counts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Roll up pre-aggregated counts; ``level`` is the number of grouping dimensions.

    Starting from counts means that only groups, not raw rows, are replicated for each level.
    """
    num_rolled_up = bit_count(grouping_id())
    return (
        counts.rollup(*dimensions)
        .agg(
            (len(dimensions) - num_rolled_up).alias("level"), F.sum(COUNT).alias(COUNT)
        )
        .select("level", *dimensions, COUNT)
    )


def apply_count_deltas(
    counts: DataFrame, changes: DataFrame, dimensions: Sequence[str], is_added_col: str
) -> DataFrame:
    """Update stored counts with rows added to (``is_added_col`` true) or removed from each group.

    Returns ``previous_count``, ``added``, ``removed`` and the new ``count``, which may be 0.
    """
    combined_df = counts.unionByName(
        changes.select(*dimensions, is_added_col), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(*dimensions)
        .agg(
            coalesce(F.sum(COUNT), lit(0)).alias("previous_count"),
            count_if(is_added_col).alias("added"),
            count_if(~col(is_added_col)).alias("removed"),
        )
        .withColumn(COUNT, col("previous_count") + col("added") - col("removed"))
    )
