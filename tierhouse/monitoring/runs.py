"""Column names and expressions for the run log. State comparisons are exact matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from tierhouse.functions.times import seconds_between

JOB = "dag_id"
DATE = "execution_date"
FAILED = "failed"
SUCCESS = "success"
PENDING_STATES = ("queued", "running")


def failed() -> Column:
    return col("state") == FAILED


def succeeded() -> Column:
    return col("state") == SUCCESS


def finished() -> Column:
    return col("state").isin(FAILED, SUCCESS)


def pending() -> Column:
    return col("state").isin(*PENDING_STATES)


def dated_outcomes(runs: DataFrame) -> DataFrame:
    """Return the failed or successful runs that have an execution date."""
    return runs.filter(isnotnull(DATE) & finished())


def run_order() -> Column:
    """Return the sort key for a job's dated runs: execution date, then id."""
    return struct(DATE, "id")


def duration_seconds() -> Column:
    """Return run duration as an exact decimal; null if a timestamp is missing or end < start."""
    return when(
        expr("end_date >= start_date"), seconds_between("start_date", "end_date")
    )
