"""Skew-tolerant helpers for filtering, deduplicating, joining and partitioning by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, equal_null, lit, pmod, row_number, xxhash64

from tierhouse.runtime import HOT_KEY_ROWS, materialize_and_measure

# A key with this fraction of all rows is hot regardless of the absolute row count.
_HOT_KEY_FRACTION = 0.2
_NUM_HASH_BUCKETS = 1024


@dataclass(frozen=True)
class KeyFilter:
    """Filter rows by a set of keys, stored as hashes so that millions can still be broadcast.

    Hash collisions may cause false positives, but all rows with the same key get the same result.
    """

    keys: Sequence[str]
    hashes: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyFilter:
        hashes = df.select(xxhash64(*keys).alias("_hash")).distinct()
        return cls(keys, materialize_and_measure(hashes).join_side)

    def matching(self, df: DataFrame) -> DataFrame:
        return df.join(self.hashes, xxhash64(*self.keys) == col("_hash"), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self.hashes, xxhash64(*self.keys) == col("_hash"), "left_anti")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order`` (nulls lowest). Tied rows should be duplicates.

    Spark applies the rank filter both before and after the shuffle, so each task shuffles only
    one row of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, order))
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join to ``lookup_df``, which should have few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from
    a shuffle, which is not the case for a side just grouped by the join keys. The null-safe
    comparison forces a separate shuffle on that side, so skew join optimization still applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [equal_null(key, alias) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for one task. Only the key columns are read.

    Keys are hashed into a fixed number of buckets, and the largest is compared with the mean. The
    result only selects between equivalent plans, so an estimate is enough.
    """
    bucket_counts = df.groupBy(pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))).count()
    max_count, total_count = bucket_counts.selectExpr(
        "ifnull(max(count), 0)", "ifnull(sum(count), 0)"
    ).first()
    threshold = min(HOT_KEY_ROWS.of(df.sparkSession), _HOT_KEY_FRACTION * total_count)
    return max_count - total_count / _NUM_HASH_BUCKETS > threshold


def repartition_unless_skewed(
    df: DataFrame, keys: Sequence[str], is_skewed: bool
) -> DataFrame:
    """Repartition by key so that downstream steps share one shuffle, unless ``is_skewed``.

    With a hot key, each step instead pre-aggregates and shuffles on its own finer-grained columns.
    """
    return df if is_skewed else df.repartition(*keys)
