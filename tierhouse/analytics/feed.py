"""Data quality checks that run on feed snapshots before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    max_by,
    trim,
    when,
)
from pyspark.sql.types import StructType

from tierhouse.functions.rows import pack_struct
from tierhouse.functions.times import seconds_between
from tierhouse.listings import (
    ATTRIBUTES,
    BATCH_TS,
    FIELDS,
    HISTORY_SPEC,
    KEY,
    RECORD_NO,
    is_late,
)
from tierhouse.operators.counts import count_by, sum_where
from tierhouse.operators.keyed import (
    repartition_unless_skewed,
    has_hot_key,
    latest_per_key,
    lookup_join,
)
from tierhouse.runtime import materialize, materialize_and_measure, create_report_df
from tierhouse.sources.feed import list_snapshots


def deduplicate(feed: DataFrame) -> DataFrame:
    """Keep the last record read per snapshot and id, with the original row count in ``copies``."""
    latest = max_by(pack_struct(RECORD_NO, *ATTRIBUTES), RECORD_NO)
    return (
        feed.filter(isnotnull(KEY))
        .groupBy(KEY, BATCH_TS)
        .agg(latest.alias("latest"), count("*").alias("copies"))
        .select("*", "latest.*")
        .select(BATCH_TS, RECORD_NO, *FIELDS, "copies")
    )


def find_key_conflicts(feed: DataFrame) -> DataFrame:
    """Find ids duplicated within a snapshot, flagged as ``ambiguous`` if their values differ."""
    keyed_records = feed.filter(isnotnull(KEY))
    # Duplicates are rare, so find them from the keys alone and compare only their rows.
    duplicate_keys = materialize_and_measure(
        count_by(keyed_records, [BATCH_TS, KEY]).filter("count > 1")
    )
    record_counts = (
        keyed_records.select(
            BATCH_TS, KEY, HISTORY_SPEC.digest().alias("variant"), RECORD_NO
        )
        .join(duplicate_keys.join_side, [BATCH_TS, KEY], "left_semi")
        .groupBy(BATCH_TS, KEY, "variant", RECORD_NO)
        .count()
    )
    return (
        record_counts.groupBy(BATCH_TS, KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("records"),
            count_distinct("variant").alias("variants"),
        )
        .withColumn("ambiguous", col("variants") > 1)
    )


def preview_changes(snapshot: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Classify ids as ``new``, ``changed``, ``unchanged`` or ``absent``; list changed columns."""
    columns = sorted(ATTRIBUTES)
    records = snapshot.filter(isnotnull(KEY)).select(
        KEY, RECORD_NO, pack_struct(*columns).alias("new")
    )
    column_diffs = lookup_join(
        open_rows.filter(isnotnull(KEY)),
        latest_per_key(records, [KEY], [RECORD_NO]),
        [KEY],
    ).select(
        KEY,
        lit(True).alias("stored"),
        *(
            HISTORY_SPEC.differs(name, col(name), col("new")[name]).alias(name)
            for name in columns
        ),
    )
    incoming_ids = records.select(KEY, lit(True).alias("sent"))
    flags_by_id = (
        column_diffs.unionByName(incoming_ids, allowMissingColumns=True)
        .groupBy(KEY)
        .agg(*(bool_or(flag).alias(flag) for flag in ("stored", "sent", *columns)))
        .withColumn(
            "differing", concat_ws(",", *(when(col(name), name) for name in columns))
        )
    )
    change_type = (
        when(isnull("stored"), "new")
        .when(isnull("sent"), "absent")
        .when(col("differing") != "", "changed")
        .otherwise("unchanged")
    )
    changed_columns = when(change_type == "changed", col("differing"))
    return flags_by_id.select(
        KEY, change_type.alias("change"), changed_columns.alias("changed_columns")
    )


def diff_snapshots(feed: DataFrame) -> DataFrame:
    """Count added, returned, changed, unchanged and removed ids between consecutive snapshots."""
    records = _partition_by_id(
        feed.select(KEY, BATCH_TS, RECORD_NO, HISTORY_SPEC.digest().alias("variant"))
    )
    id_window = Window.partitionBy(KEY).orderBy(BATCH_TS)
    # Pre-aggregate ids by last-seen snapshot, so only counts are joined to the run calendar.
    id_counts = (
        latest_per_key(records, [KEY, BATCH_TS], [RECORD_NO])
        .select(
            BATCH_TS,
            lag(BATCH_TS).over(id_window).alias("last_seen"),
            (lag("variant").over(id_window) == col("variant")).alias("same"),
        )
        .groupBy(BATCH_TS, "last_seen", "same")
        .count()
    )
    in_previous_snapshot = col("last_seen") == col("previous")
    metric_conditions = {
        "ids": lit(True),
        "added": isnull("last_seen"),
        "returned": ~in_previous_snapshot,
        "changed": in_previous_snapshot & ~col("same"),
        "unchanged": in_previous_snapshot & col("same"),
    }
    totals = materialize(
        _build_run_calendar(feed)
        .join(id_counts, BATCH_TS, "left")
        .groupBy(BATCH_TS, "previous")
        .agg(
            *(
                sum_where(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    previous_totals = totals.selectExpr(
        f"{BATCH_TS} AS previous", "ids AS previous_ids"
    )
    return totals.join(previous_totals, "previous", "left").selectExpr(
        BATCH_TS,
        *metric_conditions,
        "ifnull(previous_ids, 0) - changed - unchanged AS removed",
    )


def find_absence_periods(feed: DataFrame) -> DataFrame:
    """Find each gap in an id's sequence of snapshots and when the id reappeared, if it did."""
    id_window = Window.partitionBy(KEY).orderBy(BATCH_TS)
    id_snapshots = (
        _partition_by_id(feed.select(KEY, BATCH_TS))
        .distinct()
        .join(_build_run_calendar(feed), BATCH_TS)
    )
    next_run_number = coalesce(lead("number").over(id_window), col("batches"))
    return id_snapshots.select(
        KEY,
        col(BATCH_TS).alias("last_seen"),
        (next_run_number - col("number") - 1).alias("batches_missed"),
        lead(BATCH_TS).over(id_window).alias("returned_at"),
    ).filter(col("batches_missed") > 0)


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute null, blank, padded and distinct counts and maximum length per snapshot and field."""
    value = col("value")
    is_blank = trim(value) == ""
    metric_conditions = {
        "row_count": lit(True),
        "nulls": value.isNull(),
        "blanks": is_blank,
        "padded": ~is_blank & (trim(value) != value),
    }
    return (
        feed.unpivot(BATCH_TS, list(FIELDS), "field", "value")
        .groupBy(BATCH_TS, "field", "value")
        .count()
        .groupBy(BATCH_TS, "field")
        .agg(
            *(
                sum_where(condition).alias(name)
                for name, condition in metric_conditions.items()
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )


def compute_delivery_lag(feed: DataFrame) -> DataFrame:
    """Compute record, redelivery and late counts per snapshot, and the lag of its last arrival."""
    return (
        count_by(feed, [BATCH_TS, RECORD_NO, "landed_at"], "deliveries")
        .groupBy(BATCH_TS)
        .agg(
            count("*").alias("records"),
            F.sum(col("deliveries") - 1).alias("redeliveries"),
            count_if(is_late()).alias("late_records"),
            F.max("landed_at").alias("complete_at"),
        )
        .withColumn(
            "lag_seconds", seconds_between(BATCH_TS, "complete_at").cast("double")
        )
    )


def _partition_by_id(records: DataFrame) -> DataFrame:
    """Drop records with a null id and repartition by id, unless there is a hot key."""
    keyed_records = records.filter(isnotnull(KEY))
    return repartition_unless_skewed(
        keyed_records, [KEY], has_hot_key(keyed_records, [KEY])
    )


def _build_run_calendar(feed: DataFrame) -> DataFrame:
    """Build one row per scheduled run with its zero-based index, previous run and run count."""
    run_times = [snapshot.run_time for snapshot in list_snapshots(feed)]
    rows = [
        {
            BATCH_TS: run_time,
            "previous": previous,
            "number": run_number,
            "batches": len(run_times),
        }
        for run_number, (previous, run_time) in enumerate(
            zip([None, *run_times], run_times)
        )
    ]
    schema_ddl = (
        f"{BATCH_TS} timestamp_ntz, previous timestamp_ntz, number int, batches int"
    )
    return create_report_df(feed.sparkSession, rows, StructType.fromDDL(schema_ddl))
