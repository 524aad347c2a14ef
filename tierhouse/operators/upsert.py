"""SCD Type 1 upsert: newer source rows overwrite older rows in a table of current values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from tierhouse.functions.rows import pack_struct
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.operators.changes import Change
from tierhouse.operators.history import ACTION, INSERT
from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import MeasuredFrame, materialize, materialize_and_measure

UPDATE_TIMESTAMP = "update_timestamp"
UPDATE = "update"


@dataclass(frozen=True)
class UpsertResult:
    """The change an upsert makes to the ``stored`` rows, and keys with conflicting source rows."""

    stored: DataFrame
    change: Change
    conflicts: DataFrame
    conflict_count: int

    @property
    def rows(self) -> DataFrame:
        """The full table after the upsert, with an ``action`` column."""
        return self.change.applied_to(self.stored)


def insert_all(source: DataFrame, run_time: datetime) -> DataFrame:
    """Mark every source row as inserted at ``run_time``. An initial load needs no other step."""
    return source.withColumns(
        {UPDATE_TIMESTAMP: timestamp_ntz_lit(run_time), ACTION: lit(INSERT)}
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, changed_at: str, run_time: datetime
) -> UpsertResult:
    """Insert source rows with new keys and update stale target rows.

    The candidates for a target row are the source rows with its key that changed strictly after
    the row was written. The row is updated if they all agree, and left unchanged otherwise.
    Null keys never match, and rows are never deleted.
    """
    value_cols = [
        name for name in target.columns if name not in (key, UPDATE_TIMESTAMP)
    ]
    incoming = source.select(key, pack_struct(*value_cols).alias("_offer"), changed_at)
    is_new_key = isnull("_written")
    # Typically few source rows are new or updated. Identify them from keys and timestamps alone,
    # so the remaining steps process only those rows.
    changed_keys = materialize_and_measure(
        pending_keys(target, source, key, changed_at)
    )
    changed_rows = materialize(
        lookup_join(incoming, changed_keys.join_side, [key], "inner").filter(
            _is_new_or_updated(changed_at)
        )
    )
    candidates = changed_rows.filter(~is_new_key)
    has_conflict = isnotnull("_disputed_at")
    updates = materialize_and_measure(
        _summarize_candidates(candidates, key, changed_at), counting=has_conflict
    )

    should_update = expr(
        f"_offered_at > {UPDATE_TIMESTAMP} AND (_disputed_at > {UPDATE_TIMESTAMP}) IS NOT TRUE"
    )
    new_values = col("_offer").withField(UPDATE_TIMESTAMP, timestamp_ntz_lit(run_time))

    def apply_updates(df: DataFrame) -> DataFrame:
        return _overwrite_where(
            lookup_join(df, updates.join_side, [key]),
            key,
            value_cols,
            should_update,
            new_values,
        )

    def find_affected_rows(df: DataFrame) -> DataFrame:
        return lookup_join(df, updates.join_side, [key], "inner").filter(should_update)

    inserts = insert_all(
        changed_rows.filter(is_new_key).select(key, "_offer.*"), run_time
    )
    change = Change(
        inserts,
        apply_updates,
        None if updates.empty else find_affected_rows,
        updates.small,
    )
    return UpsertResult(
        target, change, updates.rows.filter(has_conflict).select(key), updates.count
    )


def pending_keys(
    target: DataFrame, source: DataFrame, key: str, changed_at: str
) -> DataFrame:
    """Return new or updated keys, with the timestamp of their oldest target row as ``_written``."""
    target_timestamps = target.filter(isnotnull(key)).select(key, UPDATE_TIMESTAMP)
    timestamps = target_timestamps.unionByName(
        source.select(key, changed_at), allowMissingColumns=True
    )
    earliest_write = F.min(UPDATE_TIMESTAMP).alias("_written")
    latest_change = F.max(changed_at).alias(changed_at)
    return (
        timestamps.groupBy(key)
        .agg(earliest_write, latest_change)
        .filter(_is_new_or_updated(changed_at))
        .drop(changed_at)
    )


def upsert_latest(
    target: DataFrame, latest: MeasuredFrame, key: str, sequence_col: str
) -> DataFrame:
    """Upsert one record per key, allowing for records that arrive out of order.

    Both sides have the same columns. A record overwrites a row if it has a later
    ``update_timestamp``, or the same one and a greater ``sequence_col``. A row without a sequence
    number is overwritten only by a record with a later timestamp.
    """
    value_cols = [
        name for name in target.columns if name not in (key, UPDATE_TIMESTAMP)
    ]
    updates = latest.join_side.select(
        key, pack_struct(*value_cols, UPDATE_TIMESTAMP).alias("_offer")
    )
    new_values = col("_offer")
    is_newer = (new_values[UPDATE_TIMESTAMP] > col(UPDATE_TIMESTAMP)) | (
        (new_values[UPDATE_TIMESTAMP] == col(UPDATE_TIMESTAMP))
        & (new_values[sequence_col] > col(sequence_col))
    )
    updated = _overwrite_where(
        lookup_join(target, updates, [key]), key, value_cols, is_newer, new_values
    )
    inserts = latest.rows.join(target.select(key).distinct(), key, "left_anti")
    return updated.unionByName(inserts.withColumn(ACTION, lit(INSERT)))


def _is_new_or_updated(changed_at: str) -> Column:
    return isnull("_written") | (col(changed_at) > col("_written"))


def _summarize_candidates(
    candidates: DataFrame, key: str, changed_at: str
) -> DataFrame:
    """Return each key's latest values, their timestamp, and that of the latest conflicting values.

    These two timestamps determine the outcome for every target row of the key, which avoids a
    many-to-many join with the source. Spark applies the top-two filter before and after the shuffle.
    """
    variants = candidates.groupBy(key, "_offer").agg(
        F.max(changed_at).alias("_offered_at")
    )
    newest_first = Window.partitionBy(key).orderBy(desc("_offered_at"))
    return (
        variants.withColumn("_place", row_number().over(newest_first))
        .filter("_place <= 2")
        .withColumn("_disputed_at", lead("_offered_at").over(newest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def _overwrite_where(
    df: DataFrame,
    key: str,
    value_cols: list[str],
    condition: Column,
    replacement: Column,
) -> DataFrame:
    merged_row = when(condition, replacement).otherwise(
        pack_struct(*value_cols, UPDATE_TIMESTAMP)
    )
    labelled = df.select(
        key, merged_row.alias("_row"), when(condition, UPDATE).alias(ACTION)
    )
    return labelled.select(key, "_row.*", ACTION)
