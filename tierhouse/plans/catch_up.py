"""Backfill missed days by running the daily pipeline for each pending snapshot, oldest first."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import BATCH_TS, KEY
from tierhouse.operators.quality import require_unique
from tierhouse.plans.bronze import apply_run
from tierhouse.plans.gold import run_gold
from tierhouse.plans.lake import Scope, bronze_table, report_path, silver_table
from tierhouse.plans.series import prepare_runs
from tierhouse.plans.silver import run_silver
from tierhouse.plans.validation import run_validation
from tierhouse.runtime import create_report_df
from tierhouse.sources.commits import Run
from tierhouse.sources.feed import list_snapshots
from tierhouse.sources.tables import Table

logger = logging.getLogger(__name__)

_JOURNAL_SCHEMA = """
    batch_ts timestamp_ntz, bronze_closed long, bronze_inserted long, silver_inserted long,
    silver_updated long, silver_rows long, invalid_rows long, gold_written boolean
"""


def journal_table(spark: SparkSession, bronze_path: str) -> Table:
    """Return the journal table, which has one entry per completed catch-up run."""
    return Table(
        spark, report_path(bronze_path, "catch_up"), StructType.fromDDL(_JOURNAL_SCHEMA)
    )


def catch_up(
    feed: DataFrame,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    refuse_repeats: bool = False,
) -> DataFrame:
    """Process every feed snapshot not yet in the journal, and return the journal.

    A validation failure leaves gold unchanged but does not block later runs. The journal entry is
    written last, so an interrupted job resumes at the first incomplete snapshot. Snapshots merged
    by another job get no entry. An unmerged snapshot older than the latest bronze run raises
    ``LateRunError``.
    """
    spark = feed.sparkSession
    journal = journal_table(spark, bronze_path)
    journal_commit = journal.latest()
    snapshots = {Run(snapshot.run_time): snapshot for snapshot in list_snapshots(feed)}
    pending = {
        run: snapshot
        for run, snapshot in snapshots.items()
        if not journal_commit.applied(run)
    }
    bronze = bronze_table(spark, bronze_path)
    silver = silver_table(spark, silver_path)
    for run, records, scope in prepare_runs(pending, bronze, silver):
        if refuse_repeats and bronze.is_due(run, bronze.latest()):
            require_unique(pending[run].records, [KEY], "the snapshot")
        commit = apply_run(records, bronze, run, scope=scope)
        if commit.runs_after(run) or not commit.applied(run).counts:
            logger.warning("Another job has merged %s; it is not journalled", run)
            continue
        entry = _finish_run(
            spark, commit.applied(run), scope, bronze_path, silver_path, gold_path
        )
        journal.append(create_report_df(spark, [entry], journal.schema), runs=[run])
    return journal.read_or_empty()


def truncate_journal_after(
    spark: SparkSession, bronze_path: str, cutoff: datetime | None
) -> None:
    """Delete the entries of rolled-back runs: those after ``cutoff``, or all if it is ``None``."""
    journal, cutoff = journal_table(spark, bronze_path), cutoff or datetime.min
    if any(run.time > cutoff for run in journal.latest().runs):
        journal.restore(
            journal.read().filter(col(BATCH_TS) <= timestamp_ntz_lit(cutoff)), cutoff
        )


def _finish_run(
    spark: SparkSession,
    bronze_run: Run,
    scope: Scope,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
) -> dict:
    silver_run = run_silver(
        spark, bronze_path, silver_path, bronze_run.time, scope
    ).applied(bronze_run)
    validation = run_validation(spark, silver_path, gate=False).first()
    if validation.passed:
        run_gold(spark, silver_path, gold_path)
    return {
        "batch_ts": bronze_run.time,
        "bronze_closed": bronze_run.counts["closed"],
        "bronze_inserted": bronze_run.counts["inserted"],
        "silver_inserted": silver_run.counts["inserted"],
        "silver_updated": silver_run.counts["updated"],
        "silver_rows": validation.total_rows,
        "invalid_rows": validation.invalid_rows,
        "gold_written": validation.passed,
    }
