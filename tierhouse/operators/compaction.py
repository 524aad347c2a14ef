"""Compact a history into contiguous periods of unchanged values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, lit

from tierhouse.functions.rows import digest, pack_struct
from tierhouse.operators.history import END, START
from tierhouse.operators.keyed import repartition_unless_skewed
from tierhouse.operators.running import (
    following,
    max_overall,
    previous,
    sum_before,
    sum_overall,
    with_window_aggregates,
)


def find_ambiguous_keys(history: DataFrame, key: str) -> DataFrame:
    """Return keys whose versions cannot be ordered because different rows share a start time."""
    row_digest = digest(name for name in history.columns if name not in (key, START))
    return (
        history.filter(isnotnull(key))
        .select(key, START, row_digest.alias("_row"))
        .groupBy(key, START)
        .agg((F.min("_row") != F.max("_row")).alias("_clash"))
        .filter("_clash")
        .select(key)
        .distinct()
    )


def compact_versions(
    history: DataFrame, key: str, value_cols: Sequence[str], is_skewed: bool = True
) -> DataFrame:
    """Merge consecutive versions with equal ``value_cols`` into a single period.

    A period runs from its first version's start to the next period's start; the final period ends
    when its last version does. ``versions`` counts the merged versions. The history must have no
    ambiguous keys.
    """
    packed_df = history.select(
        key, START, END, pack_struct(*value_cols).alias("_values")
    )
    versions = with_window_aggregates(
        repartition_unless_skewed(packed_df, [key], is_skewed).distinct(),
        [key],
        [START],
        is_skewed,
        _before=previous(pack_struct(START, "_values")),
        _number=sum_before(lit(1)),
        _size=sum_overall(lit(1)),
        _last=max_overall(pack_struct(START, END)),
    )
    period_starts = versions.filter(~equal_null("_values", "_before._values")).drop(
        "_before"
    )
    periods = with_window_aggregates(
        period_starts,
        [key],
        [START],
        is_skewed,
        _next=following(pack_struct(START, "_number")),
    )
    return periods.select(
        key,
        "_values.*",
        col(START).alias("valid_from"),
        coalesce(f"_next.{START}", f"_last.{END}").alias("valid_to"),
        (coalesce("_next._number", "_size") - col("_number")).alias("versions"),
    )
