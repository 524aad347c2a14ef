"""Streaming queries that update the monitoring panel tables from the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, struct, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tierhouse.monitoring.runs import (
    DATE,
    JOB,
    dated_outcomes,
    failed,
    run_order,
    succeeded,
)
from tierhouse.operators.keyed import lookup_join
from tierhouse.sources.commits import Progress
from tierhouse.sources.tables import Table
from tierhouse.streaming.runner import StreamRunner, get_state_table

_TREND_COLUMNS = "period_start timestamp_ntz, fail long, success long"
_STATUS_COLUMNS = """
    dag_id string, run_id long, execution_date timestamp_ntz, state string,
    failures_since_success long
"""


def trend_table(spark: SparkSession, path: str) -> Table:
    """Return the table of failed and successful run counts per sliding window."""
    return Table(spark, path, StructType.fromDDL(_TREND_COLUMNS))


def status_table(spark: SparkSession, path: str) -> Table:
    """Return the table of each job's latest run and failure count since its last success."""
    return Table(spark, path, StructType.fromDDL(_STATUS_COLUMNS))


def maintain_trend(
    runs: DataFrame,
    trend_path: str,
    runner: StreamRunner,
    period: str = "24 hours",
    every: str = "6 hours",
) -> StreamingQuery:
    """Start a query that counts run outcomes over sliding windows of the execution date.

    No watermark is set because a backfill may be dated weeks back. State holds one row per
    window, so it grows by only a few rows per day regardless of the number of runs.
    """
    counts_df = (
        dated_outcomes(runs)
        .groupBy(window(DATE, period, every))
        .agg(count_if(failed()).alias("fail"), count_if(succeeded()).alias("success"))
        .select(col("window.start").alias("period_start"), "fail", "success")
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        trend_table(batch_df.sparkSession, trend_path).overwrite(
            batch_df, progress=progress
        )

    return runner.start(counts_df, process_batch, output_mode="complete")


def maintain_status(
    runs: DataFrame, status_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that tracks each job's latest run and failure count since its last success.

    A late-arriving success can fall between known failures, so a counter is not enough. Failures
    are stored as table rows, since per-key state would be unbounded for a job that never succeeds.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        state_table = get_state_table(batch_df, status_path)
        state_table.overwrite(
            _filter_relevant_runs(state_table.read_or_empty().union(batch_df)),
            progress=progress,
        )
        last_run = F.max(struct(DATE, "id", "state"))
        status_df = (
            state_table.read()
            .groupBy(JOB)
            .agg(
                last_run["id"].alias("run_id"),
                last_run[DATE].alias(DATE),
                last_run["state"].alias("state"),
                count_if(failed()).alias("failures_since_success"),
            )
        )
        status_table(batch_df.sparkSession, status_path).overwrite(
            status_df, progress=progress
        )

    return runner.start(
        runs.filter(isnotnull(DATE)).select(JOB, DATE, "id", "state"), process_batch
    )


def _filter_relevant_runs(runs: DataFrame) -> DataFrame:
    """Return each job's latest run, its last success and any failures since that success."""
    latest_by_job_df = runs.groupBy(JOB).agg(
        F.max(run_order()).alias("last_run"),
        F.max(when(succeeded(), run_order())).alias("last_success"),
    )
    last_run = col("last_run")
    last_success = col("last_success")
    is_unresolved_failure = failed() & (
        last_success.isNull() | (run_order() > last_success)
    )
    return (
        lookup_join(runs, latest_by_job_df, [JOB], "inner")
        .filter(
            is_unresolved_failure
            | (run_order() == last_run)
            | (run_order() == last_success)
        )
        .select(*runs.columns)
    )
