"""Maintenance jobs for history tables: rollback, compaction, rebuilds and late-arriving data."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StringType, StructType

from tierhouse.listings import (
    BATCH_TS,
    CLEAN_SCHEMA,
    HISTORY_SPEC,
    KEY,
    NEW_FIELDS,
    RECORD_NO,
    SILVER_VALUE_COLUMNS,
    clean_records,
)
from tierhouse.operators import history
from tierhouse.operators.compaction import find_ambiguous_keys, compact_versions
from tierhouse.operators.keyed import has_hot_key
from tierhouse.operators.quality import require_rows
from tierhouse.plans.catch_up import truncate_journal_after
from tierhouse.plans.gold import run_gold
from tierhouse.plans.lake import PARTITION_COLUMN, bronze_table, report_path
from tierhouse.plans.silver import restore_silver
from tierhouse.runtime import materialize_and_measure
from tierhouse.sources.commits import Commit, Progress
from tierhouse.sources.tables import Table, extend_schema

logger = logging.getLogger(__name__)


def roll_back(spark: SparkSession, bronze_path: str, restore_point: datetime) -> Commit:
    """Restore bronze to its state at ``restore_point`` so that later runs can be reprocessed.

    Silver never reverts to older values automatically; use ``roll_back_layers`` to restore it too.
    """
    # Truncate the journal first so an interruption cannot leave rolled-back runs marked complete.
    truncate_journal_after(spark, bronze_path, restore_point)
    bronze = bronze_table(spark, bronze_path)
    return bronze.restore(history.restore(bronze.read(), restore_point), restore_point)


def roll_back_layers(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    restore_point: datetime,
) -> None:
    """Roll back bronze, then sync silver and gold with it. Rerun the job if it is interrupted.

    Fails before any write if no listing was open at the restore point.
    """
    valid_versions = history.as_of(
        bronze_table(spark, bronze_path).read(), restore_point
    )
    require_rows(valid_versions, f"{bronze_path} as of {restore_point}")
    roll_back(spark, bronze_path, restore_point)
    restore_silver(spark, bronze_path, silver_path, restore_point)
    run_gold(spark, silver_path, gold_path)


def compacted_table(spark: SparkSession, path: str) -> Table:
    """Return the compacted history table: contiguous periods of unchanged cleaned values."""
    period_ddl = "valid_from timestamp_ntz, valid_to timestamp_ntz, versions long"
    return Table(spark, path, extend_schema(CLEAN_SCHEMA, period_ddl), PARTITION_COLUMN)


def skipped_keys_table(spark: SparkSession, compacted_path: str) -> Table:
    """Return the table of ids skipped by the last compaction."""
    schema = StructType().add(KEY, StringType())
    return Table(spark, report_path(compacted_path, "set_aside"), schema)


def compact(spark: SparkSession, bronze_path: str, compacted_path: str) -> Commit:
    """Write a cleaned copy of the history, collapsing versions with formatting-only changes.

    Ids with conflicting rows at the same start time cannot be ordered and are skipped and reported.
    """
    versions = (
        bronze_table(spark, bronze_path).read().drop(NEW_FIELDS).filter(isnotnull(KEY))
    )
    report = skipped_keys_table(spark, compacted_path)
    if skipped_count := report.overwrite(find_ambiguous_keys(versions, KEY)).counts[
        "rows"
    ]:
        logger.warning(
            "%d ids have versions without an order; see %s", skipped_count, report.path
        )
    clean_versions = clean_records(
        versions.join(report.read(), KEY, "left_anti"), history.START, history.END
    )
    periods = compact_versions(
        clean_versions, KEY, SILVER_VALUE_COLUMNS, has_hot_key(versions, [KEY])
    )
    return compacted_table(spark, compacted_path).overwrite(periods)


def rebuild_history(
    feed: DataFrame, history_path: str, progress: Progress | None = None
) -> Commit:
    """Overwrite the history table with versions built solely from the feed records."""
    versions = history.build_history(feed, HISTORY_SPEC, BATCH_TS, [RECORD_NO])
    return bronze_table(feed.sparkSession, history_path).overwrite(
        versions, progress=progress
    )


def apply_late_records(
    merged_records: DataFrame,
    late_records: DataFrame,
    history_path: str,
    progress: Progress | None = None,
) -> Commit:
    """Apply late-arriving records to the history built from ``merged_records``.

    Only rewrites files containing a version of an affected id that is still open, or that was
    opened or closed since the earliest late record.
    """
    table = bronze_table(late_records.sparkSession, history_path)
    since = late_records.agg(F.min(BATCH_TS)).first()[0]
    if since is None:
        return table.latest()

    late_ids = materialize_and_measure(late_records.select(KEY).distinct()).join_side

    def restate(recent_versions: DataFrame) -> DataFrame:
        spec = replace(
            HISTORY_SPEC,
            carried=(NEW_FIELDS,) if NEW_FIELDS in recent_versions.columns else (),
        )
        return history.restate(
            recent_versions,
            merged_records,
            late_records,
            since,
            spec,
            BATCH_TS,
            [RECORD_NO],
        )

    return table.revise(
        since, lambda df: df.join(late_ids, KEY, "semi"), restate, progress=progress
    )
