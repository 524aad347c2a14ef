"""Skew-tolerant window functions: running totals, per-key aggregates, lag and lead.

A window sends all rows of a key to one task, which stalls when one key holds a third of the data.
With such a hot key, the rows are range-partitioned into equal slices by key and sort order. Each
slice is windowed independently, and the few keys that cross a slice boundary are then combined
with the partial results from their other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """A window function that can be computed slice by slice.

    ``over`` is applied to the rows within a slice, and across a key's per-slice ``summary`` values.
    ``combine`` merges these two results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum over the key's preceding rows, or 0 for its first row."""

    def sum_preceding(values: Column, window: WindowSpec) -> Column:
        return zeroifnull(F.sum(values).over(window.rowsBetween(*_PRECEDING_FRAME)))

    return WindowAggregate(
        value,
        sum_preceding,
        F.sum,
        lambda partial, carryover: partial + zeroifnull(carryover),
    )


def min_before(value: Column) -> WindowAggregate:
    """Return the minimum over the key's preceding rows."""
    return WindowAggregate(value, _over_frame(F.min, _PRECEDING_FRAME), F.min, least)


def sum_overall(value: Column) -> WindowAggregate:
    """Return the sum over all rows of the key."""
    return WindowAggregate(
        value,
        _over_frame(F.sum, _UNBOUNDED_FRAME),
        F.sum,
        lambda partial, carryover: coalesce(carryover, partial),
    )


def max_overall(value: Column) -> WindowAggregate:
    """Return the maximum over all rows of the key."""
    return WindowAggregate(value, _over_frame(F.max, _UNBOUNDED_FRAME), F.max, greatest)


def previous(value: Column) -> WindowAggregate:
    """Return the previous row's value. It must be non-null and non-decreasing in window order."""
    return WindowAggregate(
        value, lambda values, window: lag(values).over(window), F.max, coalesce
    )


def following(value: Column) -> WindowAggregate:
    """Return the next row's value. It must be non-null and non-decreasing in window order."""
    return WindowAggregate(
        value, lambda values, window: lead(values).over(window), F.min, coalesce
    )


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    hot: bool = True,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate. Ties on ``order`` within a key are broken arbitrarily.

    Callers that have ruled out skew, using ``has_hot_key`` on these rows or their source table,
    can pass ``hot=False`` to use a plain window, which saves a shuffle and a checkpoint.
    """
    if not hot:
        return _apply_window_aggregates(
            rows, Window.partitionBy(*keys).orderBy(*order), aggregates
        )

    # Range boundaries are sampled, so materialize to give both downstream plans the same slices.
    sliced = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partials = _apply_window_aggregates(
        sliced, Window.partitionBy(*keys, "_slice").orderBy(*order), aggregates
    )
    # At most two rows per slice to broadcast: only its first and last key can cross a boundary.
    carryover = broadcast(_compute_slice_carryover(sliced, keys, aggregates))
    return lookup_join(partials, carryover, [*keys, "_slice"]).select(
        *rows.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    hot: bool = True,
) -> DataFrame:
    """Compute the ``count``, ``sum`` and nearest-rank percentiles of each key's values.

    Percentile p of n values is the value at 1-based rank ceil(p * n / 100) in ascending order.
    Spark's ``percentile`` would hold all values of a key in one buffer.
    """
    values = rows.filter(isnotnull(value_col)).select(*keys, value_col)
    weight = lit(1)
    if hot:
        # Equal values cannot be split across slices, so rank each once, weighted by its count.
        values = values.groupBy(*keys, value_col).count()
        weight = col("count")
    aggregates = {"smaller": sum_before(weight), "size": sum_overall(weight)}
    ranked = with_window_aggregates(values, keys, [value_col], hot, **aggregates)
    scaled_rank = (col("smaller") + weight) * 100
    return ranked.groupBy(*keys).agg(
        F.sum(weight).alias("count"),
        F.sum(col(value_col) * weight).alias("sum"),
        *(
            F.min(when(scaled_rank >= col("size") * percentile, col(value_col))).alias(
                name
            )
            for name, percentile in percentiles.items()
        ),
    )


def _over_frame(
    agg_func: Callable[[Column], Column], frame: tuple[int, int]
) -> Callable[[Column, WindowSpec], Column]:
    return lambda values, window: agg_func(values).over(window.rowsBetween(*frame))


def _apply_window_aggregates(
    rows: DataFrame, window: WindowSpec, aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    return rows.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
    )


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], aggregates: Mapping[str, WindowAggregate]
) -> DataFrame:
    """For each slice of a multi-slice key, compute the contribution of the key's other slices."""
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(agg.summary(agg.value).alias(name) for name, agg in aggregates.items())
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    return summaries.select(
        *keys,
        "_slice",
        count("*").over(slice_window.rowsBetween(*_UNBOUNDED_FRAME)).alias("_pieces"),
        *(
            agg.over(col(name), slice_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    ).filter("_pieces > 1")
