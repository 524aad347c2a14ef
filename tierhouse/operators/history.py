"""SCD Type 2 history: one row per version of a key, valid from its start to its exclusive end.

A merge computes a change set from the open rows and the incoming records. Closes and inserts share
one run time, so a key's versions are contiguous and can be committed together. Closed rows are
never read, and change detection uses only keys and digests, so attributes are shuffled only for
inserted records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tierhouse.functions.rows import digest, pack_struct
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.operators.changes import Change
from tierhouse.operators.keyed import (
    KeyFilter,
    repartition_unless_skewed,
    has_hot_key,
    latest_per_key,
    lookup_join,
)
from tierhouse.runtime import materialize, materialize_and_measure

START = "start_timestamp"
END = "end_timestamp"

# A merge labels each row with the action applied to it; the action is null for unchanged rows.
ACTION = "action"
CLOSE = "close"
INSERT = "insert"


@dataclass(frozen=True)
class HistorySpec:
    """An entity's business key and the columns whose changes create a new version.

    Tracked columns are compared as raw strings. Null is treated as ``''`` unless ``null_as`` sets
    another replacement for the column. Each key of the map column ``tracked_map`` is tracked the
    same way. ``carried`` columns are stored with a version but never compared.
    """

    key: str
    tracked: tuple[str, ...]
    null_as: Mapping[str, str] = field(default_factory=dict)
    tracked_map: str | None = None
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.key,
            *self.tracked,
            *filter(None, [self.tracked_map]),
            *self.carried,
        )

    def differs(self, name: Column | str, value: Column, other: Column) -> Column:
        """Return whether two values of the tracked column ``name`` differ after normalization."""
        return self._comparable(name, value) != self._comparable(name, other)

    def digest(self) -> Column:
        """Return a digest that is equal for two rows exactly when no tracked column differs."""
        null_as = {**dict.fromkeys(self.tracked, ""), **self.null_as}
        return digest(self.tracked, null_as, self.tracked_map)

    def _comparable(self, name: Column | str, value: Column) -> Column:
        if isinstance(name, str):
            null_defaults = [lit(self.null_as.get(name, ""))]
        else:
            overrides = (
                when(name == column, default)
                for column, default in self.null_as.items()
            )
            null_defaults = [*overrides, lit("")]
        return coalesce(value.cast("string"), *null_defaults)


def is_open() -> Column:
    """Return whether a version has no end timestamp."""
    return isnull(END)


def is_open_or_changed_since(since: datetime) -> Column:
    """Return whether a version is open, or started or ended at or after ``since``."""
    return (
        is_open()
        | (col(END) >= timestamp_ntz_lit(since))
        | (col(START) >= timestamp_ntz_lit(since))
    )


def valid_at(time: Column) -> Column:
    """Return whether a version's validity interval contains ``time``."""
    return (col(START) <= time) & (is_open() | (col(END) > time))


def as_of(history: DataFrame, time: datetime) -> DataFrame:
    """Return the versions that were valid at ``time``."""
    return history.filter(valid_at(timestamp_ntz_lit(time)))


def restore(history: DataFrame, time: datetime) -> DataFrame:
    """Roll the history back to ``time``: drop later versions and reopen those closed after it."""
    restore_point = timestamp_ntz_lit(time)
    return history.filter(col(START) <= restore_point).withColumn(
        END, when(col(END) <= restore_point, col(END))
    )


def create_open_versions(
    records: DataFrame, spec: HistorySpec, start: Column
) -> DataFrame:
    """Convert every record to an inserted, open version. An initial load needs no other step."""
    return _mark_inserted(
        records.select(
            *spec.columns, start.alias(START), timestamp_ntz_lit(None).alias(END)
        )
    )


def snapshot_change(
    open_rows: DataFrame,
    records: DataFrame,
    spec: HistorySpec,
    order: Sequence[str],
    run_time: datetime,
    close_absent: bool = False,
) -> Change:
    """Compute the change set for merging one snapshot into the open rows.

    Only the latest record per key by ``order`` is used. Each open row that differs from it is
    closed, and the record is inserted unless an open row equals it. Records with a null key never
    match and are all inserted. Unmatched open rows stay open, unless ``close_absent`` marks the
    input as a full snapshot.
    """
    run_ts = timestamp_ntz_lit(run_time)
    null_ts = timestamp_ntz_lit(None)
    source_df = records.withColumns({START: run_ts, END: null_ts})
    return _merge_versions(
        open_rows,
        source_df,
        spec,
        order,
        absent_end=run_ts if close_absent else null_ts,
    )


def backlog_change(
    open_rows: DataFrame,
    records: DataFrame,
    spec: HistorySpec,
    time: str,
    order: Sequence[str],
) -> Change:
    """Compute the change set for merging multiple snapshots, as if applied in ``time`` order.

    The snapshots are first collapsed into versions. Only a key's first version is compared with
    its stored rows; later versions are inserted unchanged.
    """
    versions = materialize(_build_versions(records, spec, time, order))
    first_versions, later_versions = (
        versions.filter(predicate).drop("_first")
        for predicate in ("_first", "NOT _first")
    )
    null_key_versions = create_open_versions(
        records.filter(isnull(spec.key)), spec, col(time)
    )
    change = _merge_versions(
        open_rows, first_versions, spec, [START], absent_end=timestamp_ntz_lit(None)
    )
    return change.adding(_mark_inserted(later_versions)).adding(null_key_versions)


def drop_unchanged_records(
    open_rows: DataFrame,
    records: DataFrame,
    spec: HistorySpec,
    time: str,
    order: Sequence[str],
) -> DataFrame:
    """Drop records that would be no-ops when snapshots are merged in ``time`` order.

    After a merge, all open rows of a key equal its latest record, so a snapshot that repeats those
    values leaves the key unchanged. This does not hold for merges that close absent keys.
    """
    row_digest = spec.digest().alias("_digest")
    source_df = records.select(spec.key, time, *order, row_digest)
    combined_df = source_df.unionByName(
        open_rows.select(spec.key, row_digest), allowMissingColumns=True
    )
    # Open rows have a null time, so they sort first. If their digests differ, any incoming record
    # closes at least one of them.
    current_digest = when(
        isnotnull(time) | (col("_least") == col("_last")), col("_last")
    )
    changes = (
        repartition_unless_skewed(
            combined_df, [spec.key], has_hot_key(combined_df, [spec.key])
        )
        .groupBy(spec.key, time)
        .agg(
            F.max(pack_struct(*order, "_digest"))["_digest"].alias("_last"),
            F.min("_digest").alias("_least"),
        )
        .withColumn(
            "_before",
            lag(current_digest).over(Window.partitionBy(spec.key).orderBy(time)),
        )
        .filter(isnull(spec.key) | ~equal_null("_last", "_before"))
        .filter(isnotnull(time))
    )
    return KeyFilter.of(changes, [spec.key, time]).matching(records)


def merge_snapshot(open_rows: DataFrame, *args, **kwargs) -> DataFrame:
    """Apply ``snapshot_change`` and return the unchanged, closed and inserted rows."""
    return snapshot_change(open_rows, *args, **kwargs).applied_to(open_rows)


def merge_backlog(open_rows: DataFrame, *args, **kwargs) -> DataFrame:
    """Apply ``backlog_change`` and return the unchanged, closed and inserted rows."""
    return backlog_change(open_rows, *args, **kwargs).applied_to(open_rows)


def build_history(
    records: DataFrame, spec: HistorySpec, time: str, order: Sequence[str]
) -> DataFrame:
    """Build a new history from a series of snapshots, ignoring records with a null key."""
    return _build_versions(records, spec, time, order).drop("_first")


def restate(
    history: DataFrame,
    existing_records: DataFrame,
    late_records: DataFrame,
    since: datetime,
    spec: HistorySpec,
    time: str,
    order: Sequence[str],
) -> DataFrame:
    """Correct the history built from ``existing_records`` with late-arriving records.

    A late record can split, shift or remove a version, so affected keys are rebuilt; versions of
    all other keys pass through. No late record may be older than ``since``. Stored versions
    substitute for their source records, so only recent existing records are read, and versions
    that ended before ``since`` may be omitted from ``history``.
    """
    reconstructed_records = history.drop(END).withColumnRenamed(START, time)
    recent_records = existing_records.filter(col(time) >= timestamp_ntz_lit(since))
    prior_records = recent_records.unionByName(
        reconstructed_records, allowMissingColumns=True
    )
    affected_keys = materialize_and_measure(
        late_records.select(spec.key).dropna().distinct()
    ).join_side
    records = lookup_join(prior_records, affected_keys, [spec.key], "left_semi")
    records = records.unionByName(late_records, allowMissingColumns=True)
    unaffected_versions = lookup_join(history, affected_keys, [spec.key], "left_anti")
    return unaffected_versions.unionByName(build_history(records, spec, time, order))


def diff_histories(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Compare two histories by key and start: ``added``, ``removed``, ``new_end`` or ``none``."""
    before = old.select(
        key, START, col(END).alias("old_end"), lit(True).alias("_in_old")
    )
    after = new.select(
        key, START, col(END).alias("new_end"), lit(True).alias("_in_new")
    )
    correction = (
        when(isnull("_in_old"), "added")
        .when(isnull("_in_new"), "removed")
        .when(equal_null("old_end", "new_end"), "none")
        .otherwise("new_end")
    )
    return before.join(after, [key, START], "full").select(
        key, START, "old_end", "new_end", correction.alias("correction")
    )


def _mark_inserted(versions: DataFrame) -> DataFrame:
    return versions.withColumn(ACTION, lit(INSERT))


def _build_versions(
    records: DataFrame, spec: HistorySpec, time: str, order: Sequence[str]
) -> DataFrame:
    """Build one version per change in a key's values, each ending where the next one starts."""
    required_cols = dict.fromkeys((*spec.columns, time, *order))
    keyed_records = records.filter(isnotnull(spec.key)).select(*required_cols)
    keyed_records = repartition_unless_skewed(
        keyed_records, [spec.key], has_hot_key(keyed_records, [spec.key])
    )
    # Even for a hot key, only one row per snapshot reaches this window.
    key_window = Window.partitionBy(spec.key).orderBy(time)
    return (
        latest_per_key(keyed_records, [spec.key, time], order)
        .withColumn("_digest", spec.digest())
        .withColumn("_before", lag("_digest").over(key_window))
        .filter(~equal_null("_digest", "_before"))
        .select(
            *spec.columns,
            col(time).alias(START),
            lead(time).over(key_window).alias(END),
            isnull("_before").alias("_first"),
        )
    )


def _merge_versions(
    open_rows: DataFrame,
    source_df: DataFrame,
    spec: HistorySpec,
    order: Sequence[str],
    absent_end: Column,
) -> Change:
    """Compute the change set for merging each key's latest source version into the open rows.

    An open row that differs from that version is closed at the version's start. An equal row is
    kept in place of the version and takes its end. Versions with a null key are all inserted.
    """
    join_keys = [spec.key]
    changes = materialize_and_measure(
        _changes(open_rows, source_df, spec, order, absent_end), col("_closes")
    )
    keys_to_close = changes.join_side.filter("_closes").drop(
        "_closes", "_inserts", "_order"
    )
    is_unchanged = isnotnull("_digest") & (col("_digest") == spec.digest())

    def close_versions(target_df: DataFrame) -> DataFrame:
        return (
            lookup_join(target_df, keys_to_close, join_keys)
            .withColumn(END, when(is_unchanged, col("_until")).otherwise(col("_from")))
            .withColumn(ACTION, when(isnotnull(END), CLOSE))
            .drop("_digest", "_from", "_until")
        )

    def filter_affected(target_df: DataFrame) -> DataFrame:
        return lookup_join(target_df, keys_to_close, join_keys, "left_semi")

    # Filtering leaves only duplicates of one record per key, so the window sees no hot keys.
    sort_key = pack_struct(*order)
    is_null_key = isnull(spec.key)
    new_versions = lookup_join(
        source_df, changes.join_side.filter("_inserts"), join_keys, "inner"
    )
    new_versions = new_versions.filter(is_null_key | (sort_key == col("_order")))
    row_number = F.row_number().over(
        Window.partitionBy(spec.key, *order).orderBy(START)
    )
    deduplicated_df = new_versions.withColumn("_copy", row_number).filter(
        is_null_key | (col("_copy") == 1)
    )
    inserts = _mark_inserted(deduplicated_df.select(*spec.columns, START, END))
    return Change(
        inserts,
        close_versions,
        filter_affected if changes.count else None,
        changes.small,
    )


def _changes(
    open_rows: DataFrame,
    source_df: DataFrame,
    spec: HistorySpec,
    order: Sequence[str],
    absent_end: Column,
) -> DataFrame:
    """Return one row per key affected by the merge, typically a small fraction of all keys.

    ``_order``, ``_digest``, ``_from`` and ``_until`` describe the key's latest source version, and
    ``_inserts`` is true if no open row equals it. Both sides are unioned and aggregated in two
    stages, by key and digest and then by key, so a hot key is first spread across tasks and then
    reduced to one row per task.
    """
    row_digest = when(isnotnull(spec.key), spec.digest()).alias("_digest")
    source_version = struct(pack_struct(*order).alias("order"), START, END).alias(
        "offer"
    )
    key_digests = (
        source_df.select(spec.key, row_digest, source_version)
        .unionByName(open_rows.select(spec.key, row_digest), allowMissingColumns=True)
        .groupBy(spec.key, "_digest")
        .agg(expr("max(offer) AS offer"), expr("bool_or(offer IS NULL) AS stored"))
    )
    match_condition = "last.offer IS NOT NULL AND last._digest IS NOT NULL"
    return (
        key_digests.groupBy(spec.key)
        .agg(
            expr("max(struct(offer, _digest, stored)) AS last"),
            expr("count_if(stored) AS variants"),
        )
        .withColumns({"matched": expr(match_condition), "absent_end": absent_end})
        .selectExpr(
            spec.key,
            "last.offer.order AS _order",
            "if(matched, last._digest, NULL) AS _digest",
            f"if(matched, last.offer.{START}, absent_end) AS _from",
            f"last.offer.{END} AS _until",
            "last.offer IS NOT NULL AND NOT (matched AND last.stored) AS _inserts",
            f"""variants > int(matched AND last.stored AND last.offer.{END} IS NULL)
                AND (matched OR absent_end IS NOT NULL) AS _closes""",
        )
        .filter("_inserts OR _closes")
    )
