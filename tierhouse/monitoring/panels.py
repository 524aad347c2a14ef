"""Dashboard panels: latest status, outcome trend, run history and job catalog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    nullifzero,
    rank,
)

from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.monitoring.runs import (
    DATE,
    JOB,
    duration_seconds,
    failed,
    finished,
    succeeded,
)
from tierhouse.operators.counts import count_by

PANEL_ROWS = 50


def latest_status(runs: DataFrame) -> DataFrame:
    """Return the runs at each job's latest execution date, newest first, including ties."""
    dated_runs = runs.filter(isnotnull(DATE)).select(JOB, DATE, "state")
    # Spark also applies the rank filter map-side, so only each task's latest runs are shuffled.
    ranked_df = dated_runs.withColumn(
        "rank", rank().over(Window.partitionBy(JOB).orderBy(desc(DATE)))
    )
    return ranked_df.filter("rank = 1").drop("rank").orderBy(desc(DATE), JOB)


def failures_by_date(runs: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Count failed runs per execution date, for the latest ``limit`` dates with failures."""
    failure_counts = count_by(runs.filter(failed()), [DATE], "fail")
    return failure_counts.orderBy(desc_nulls_last(DATE)).limit(limit)


def successes_by_date(runs: DataFrame) -> DataFrame:
    """Count successful runs per execution date."""
    return count_by(runs.filter(succeeded()), [DATE], "success")


def outcome_trend(runs: DataFrame) -> DataFrame:
    """Count failed and successful runs per execution date in one pass. Zero counts become null."""
    return (
        runs.filter(finished())
        .groupBy(DATE)
        .agg(
            nullifzero(count_if(failed())).alias("fail"),
            nullifzero(count_if(succeeded())).alias("success"),
        )
    )


def history(runs: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Return the runs whose execution date is in ``[since, until)``, with their durations."""
    seconds = duration_seconds().cast("double").alias("duration_seconds")
    in_period = (col(DATE) >= timestamp_ntz_lit(since)) & (
        col(DATE) < timestamp_ntz_lit(until)
    )
    return runs.filter(in_period).select("id", JOB, DATE, "state", seconds)


def catalog_page(catalog: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the first ``limit`` jobs by name, with their owners and status."""
    return (
        catalog.select(JOB, "is_active", "owners", "last_parsed_time")
        .orderBy(JOB)
        .limit(limit)
    )
