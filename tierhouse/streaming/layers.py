"""Streaming queries that incrementally update the bronze, silver and gold tables from the feed.

Records may be late, duplicated or out of order. They are always ordered by snapshot and record
number, never by arrival time, so results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from tierhouse.errors import JobError
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import (
    BATCH_TS,
    FEED_SCHEMA,
    GOLD_DIMENSIONS,
    KEY,
    RECORD_NO,
    SILVER_SCHEMA,
    clean_records,
    cleaned,
)
from tierhouse.operators.counts import COUNT, apply_count_deltas
from tierhouse.operators.keyed import latest_per_key
from tierhouse.operators.upsert import UPDATE_TIMESTAMP, upsert_latest
from tierhouse.plans.lake import PARTITION_COLUMN, bronze_table, gold_table, report_path
from tierhouse.plans.maintenance import apply_late_records, rebuild_history
from tierhouse.runtime import is_empty, materialize_and_measure
from tierhouse.sources.commits import Progress
from tierhouse.sources.tables import Table, extend_schema
from tierhouse.streaming.runner import (
    StreamRunner,
    has_streaming_writes,
    get_state_table,
)

logger = logging.getLogger(__name__)

# Compact the gold state table to one row per id after this many micro-batches.
_APPENDS_PER_FOLD = 8


def get_rejected_table(spark: SparkSession, bronze_path: str) -> Table:
    """Return the table of records rejected for being dated at or before the last batch run."""
    return Table(spark, report_path(bronze_path, "refused"), FEED_SCHEMA)


def maintain_history(
    records: DataFrame, bronze_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that maintains the bronze version history, dropping records with a null id.

    Batch runs do not retain no-op records, so the stream cannot determine the effect of a record
    dated at or before the last run. Such records are written to the rejected table instead;
    those from snapshots that were never merged can be ingested by a replay.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        latest_commit = bronze_table(batch_df.sparkSession, bronze_path).latest()
        if latest_commit.runs:
            is_too_late = col(BATCH_TS) <= timestamp_ntz_lit(
                latest_commit.runs[-1].time
            )
            _reject_late_records(
                batch_df.filter(is_too_late),
                get_rejected_table(batch_df.sparkSession, bronze_path),
                progress,
            )
            batch_df = batch_df.filter(~is_too_late)
        # Keep no-op records in state too: an earlier record arriving late can make them changes.
        state_table = get_state_table(batch_df, bronze_path)
        if latest_commit.version:
            min_day = batch_df.agg(F.min("day")).first()[0]
            recent_df = state_table.read_or_empty().filter(col("day") >= min_day)
            apply_late_records(recent_df, batch_df, bronze_path, progress)
        else:
            rebuild_history(batch_df, bronze_path, progress)
        state_table.append(batch_df, progress=progress)

    # Add a date column for data skipping: Spark can skip files by date but not by timestamp_ntz.
    return runner.start(
        _drop_null_keys(records).withColumn("day", col(BATCH_TS).cast("date")),
        process_batch,
    )


def maintain_silver(
    records: DataFrame, silver_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that upserts cleaned records into silver, keeping the latest per id.

    The snapshot time is used as the update timestamp. Only files containing an id from the
    micro-batch are rewritten. They gain a record number column that breaks ties within a
    snapshot and is not visible to readers using the standard silver schema.
    """
    schema = extend_schema(SILVER_SCHEMA, f"{RECORD_NO} long")

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        silver = Table(batch_df.sparkSession, silver_path, schema, PARTITION_COLUMN)
        latest_df = latest_per_key(batch_df, [KEY], [BATCH_TS, RECORD_NO])
        updates = materialize_and_measure(
            clean_records(latest_df, col(BATCH_TS).alias(UPDATE_TIMESTAMP), RECORD_NO)
        )
        silver.rewrite(
            lambda target_df: target_df.join(updates.join_side, KEY, "left_semi"),
            lambda target_df: upsert_latest(target_df, updates, KEY, RECORD_NO),
            progress=progress,
        )

    return runner.start(_drop_null_keys(records), process_batch)


def maintain_gold(
    records: DataFrame, gold_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that incrementally counts ids by their latest location and type.

    Raises ``JobError`` if a batch job wrote the table, since the ids already counted are unknown.
    """
    latest_commit = gold_table(records.sparkSession, gold_path).latest()
    if latest_commit.version and not has_streaming_writes(latest_commit):
        raise JobError(f"{gold_path} was not written by a stream")

    def get_latest_entries(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(KEY).agg(F.max("entry").alias("entry"))

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        gold = gold_table(batch_df.sparkSession, gold_path)
        state_table = get_state_table(batch_df, gold_path)
        updates = materialize_and_measure(get_latest_entries(batch_df))
        previous_df = get_latest_entries(
            state_table.read_or_empty().join(updates.join_side, KEY, "left_semi")
        )
        changes_df = (
            updates.rows.join(
                previous_df.withColumnRenamed("entry", "old"), KEY, "left"
            )
            .filter("old IS NULL OR (entry > old AND entry.group != old.group)")
            .selectExpr(
                "stack(2, entry.group, true, old.group, false) AS (place, entered)"
            )
            .filter("place IS NOT NULL")
            .select("place.*", "entered")
        )
        counts_df = apply_count_deltas(
            gold.read_or_empty(), changes_df, GOLD_DIMENSIONS, "entered"
        )
        # Commit counts before state: once state is updated, a retried batch produces no deltas.
        gold.overwrite(counts_df.filter(col(COUNT) > 0), progress=progress)
        if (
            len(state_table.append(updates.rows, progress=progress).folders)
            > _APPENDS_PER_FOLD
        ):
            state_table.overwrite(get_latest_entries(state_table.read()))

    entry = struct(
        BATCH_TS, RECORD_NO, struct(*cleaned(*GOLD_DIMENSIONS)).alias("group")
    )
    return runner.start(
        _drop_null_keys(records).select(KEY, entry.alias("entry")), process_batch
    )


def _drop_null_keys(records: DataFrame) -> DataFrame:
    return records.filter(isnotnull(KEY)).select(*FEED_SCHEMA.names)


def _reject_late_records(
    records: DataFrame, rejected_table: Table, progress: Progress
) -> None:
    if not is_empty(records):
        rejected_table.append(records, progress=progress)
        logger.error(
            "Records from before the last batch run were refused; see %s",
            rejected_table.path,
        )
