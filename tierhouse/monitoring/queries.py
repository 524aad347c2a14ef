"""Monitoring reports that run against a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.monitoring import load, panels
from tierhouse.sources.inputs import CATALOG, RUNS

PANEL_SINCE = datetime(2025, 4, 30)
PANEL_UNTIL = datetime(2025, 5, 8)
LAST_SCHEDULED_DAY = date(2025, 5, 7)


def run_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status panel: the latest run of every job, newest first."""
    return panels.latest_status(RUNS.read(spark, data_dir))


def runs_failed_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend panel: failed run counts for the 50 latest execution dates with failures."""
    return panels.failures_by_date(RUNS.read(spark, data_dir))


def runs_success_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend panel: successful run counts per execution date."""
    return panels.successes_by_date(RUNS.read(spark, data_dir))


def run_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend panel: failed and successful run counts per execution date."""
    return panels.outcome_trend(RUNS.read(spark, data_dir))


def run_history(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PANEL_SINCE,
    until: datetime = PANEL_UNTIL,
) -> DataFrame:
    """History panel: all runs in a date range, with their durations."""
    return panels.history(RUNS.read(spark, data_dir), since, until)


def job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog panel: the first 50 jobs by name, with their owners and status."""
    return panels.catalog_page(CATALOG.read(spark, data_dir))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact run duration statistics per job, for finding bottlenecks."""
    return load.duration_statistics(RUNS.read(spark, data_dir))


def approx_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p95 and p99 run durations per day."""
    return load.daily_duration_estimates(RUNS.read(spark, data_dir))


def run_concurrency_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent runs per day."""
    return load.concurrency_peaks(RUNS.read(spark, data_dir))
