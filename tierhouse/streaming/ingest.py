"""Streaming ingestion that stores each feed record once, despite late or duplicate deliveries.

A watermark would evict old records from state and miss their duplicates, while deduplicating
without one needs unbounded state. Batches are deduplicated against the target tables instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.functions.times import hour_start
from tierhouse.listings import (
    BATCH_TS,
    FEED_SCHEMA,
    KEY,
    RECORD_NO,
    REQUIRED_COLUMNS,
    is_late,
)
from tierhouse.operators.keyed import latest_per_key
from tierhouse.operators.quality import (
    invalid_rows,
    has_missing_required,
    filter_valid_rows,
)
from tierhouse.plans.validation import get_quarantine_table
from tierhouse.runtime import materialize
from tierhouse.sources.commits import Progress
from tierhouse.sources.tables import Table
from tierhouse.streaming.runner import StreamRunner

_QUALITY_COLUMNS = (
    "hour_start timestamp_ntz, records long, invalid_records long, passed boolean"
)


def get_record_table(spark: SparkSession, path: str) -> Table:
    """Return the table of deduplicated feed records."""
    return Table(spark, path, FEED_SCHEMA)


def get_quality_table(spark: SparkSession, path: str) -> Table:
    """Return the table of total and invalid record counts per landing hour."""
    return Table(spark, path, StructType.fromDDL(_QUALITY_COLUMNS))


def store_records(
    records: DataFrame, table_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a streaming query that appends records not already in the table."""

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        table = get_record_table(batch.sparkSession, table_path)
        table.append(_deduplicate_batch(batch, table), progress=progress)

    return runner.start(records, process_batch)


def validate_and_route_records(
    records: DataFrame,
    valid_path: str,
    quarantine_path: str,
    quality_path: str,
    runner: StreamRunner,
) -> StreamingQuery:
    """Route each new record to the valid or quarantine table, and update the hourly counts."""

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        spark = batch.sparkSession
        valid = get_record_table(spark, valid_path)
        quality = get_quality_table(spark, quality_path)
        quarantine = get_quarantine_table(spark, quarantine_path, FEED_SCHEMA)
        new_records = materialize(_deduplicate_batch(batch, valid, quarantine))
        # Write the counts first: once records are stored, a retried batch drops them as duplicates.
        quality.overwrite(
            _update_hourly_counts(quality.read_or_empty(), new_records),
            progress=progress,
        )
        valid.append(
            filter_valid_rows(new_records, REQUIRED_COLUMNS), progress=progress
        )
        quarantine.append(
            invalid_rows(new_records, REQUIRED_COLUMNS), progress=progress
        )

    return runner.start(records, process_batch)


def summarize_deliveries(records: DataFrame) -> DataFrame:
    """Count records, distinct ids and late records per snapshot and raw country."""
    return records.groupBy(BATCH_TS, "country").agg(
        count("*").alias("records"),
        count_distinct(KEY).alias("ids"),
        count_if(is_late()).alias("late_records"),
    )


def _deduplicate_batch(batch: DataFrame, *tables: Table) -> DataFrame:
    """Deduplicate a micro-batch and drop records that already exist in any of the tables."""
    deduplicated = latest_per_key(batch, [RECORD_NO], [RECORD_NO])
    key_dfs = [table.read().select(RECORD_NO) for table in tables if table.exists()]
    if not key_dfs:
        return deduplicated
    # Record numbers follow arrival order, so this range filter skips most earlier batches' files.
    min_key, max_key = batch.agg(F.min(RECORD_NO), F.max(RECORD_NO)).first()
    existing_keys = reduce(DataFrame.union, key_dfs).filter(
        col(RECORD_NO).between(min_key, max_key)
    )
    return deduplicated.join(existing_keys, RECORD_NO, "left_anti")


def _update_hourly_counts(hourly_counts: DataFrame, records: DataFrame) -> DataFrame:
    increments = records.select(
        hour_start("landed_at").alias("hour_start"),
        lit(1).alias("records"),
        has_missing_required(REQUIRED_COLUMNS).cast("int").alias("invalid_records"),
    )
    return (
        increments.unionByName(hourly_counts.drop("passed"))
        .groupBy("hour_start")
        .agg(*(F.sum(name).alias(name) for name in ("records", "invalid_records")))
        .withColumn("passed", col("invalid_records") == 0)
    )
