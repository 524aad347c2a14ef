"""Run duration and concurrency metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    lit,
    percentile_approx,
    stack,
)

from tierhouse.functions.times import date_range, last_day_before
from tierhouse.monitoring.runs import JOB, duration_seconds
from tierhouse.operators.keyed import has_hot_key
from tierhouse.operators.running import exact_percentiles

_DAILY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def duration_statistics(runs: DataFrame) -> DataFrame:
    """Return the exact total, median, 95th percentile and maximum run duration per job."""
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "max_seconds": 100}
    durations = runs.select(JOB, duration_seconds().alias("seconds"))
    is_skewed = has_hot_key(runs, [JOB])
    return exact_percentiles(
        durations, [JOB], "seconds", percentiles, is_skewed
    ).select(
        JOB,
        col("count").alias("runs"),
        col("sum").cast("double").alias("total_seconds"),
        *(col(name).cast("double") for name in percentiles),
    )


def daily_duration_estimates(runs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate p50, p95 and p99 durations per start date, with rank error at most 1/accuracy."""
    quantiles = percentile_approx("seconds", list(_DAILY_QUANTILES.values()), accuracy)
    return (
        runs.select(
            col("start_date").cast("date").alias("day"),
            duration_seconds().cast("double").alias("seconds"),
        )
        .dropna()
        .groupBy("day")
        .agg(
            count("*").alias("runs"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_DAILY_QUANTILES)
            ),
        )
    )


def concurrency_peaks(runs: DataFrame) -> DataFrame:
    """Return each day's active run count, peak concurrency and the time it was first reached.

    Concurrency is the running sum of start and end events. A run that crosses midnight gets a new
    start event on each following day, so days can be processed independently.
    """
    start = col("start_date")
    end = col("end_date")
    valid_runs = runs.filter(end > start)
    events = valid_runs.select(
        stack(lit(2), start, lit(1), lit(0), end, lit(0), lit(1)).alias(
            "at", "arrived", "left"
        )
    )
    day = col("at").cast("date")
    ends_at_midnight = (col("left") > 0) & (col("at") == day.cast("timestamp_ntz"))
    carryover_events = (
        valid_runs.groupBy(
            date_add(start.cast("date"), 1).alias("first"),
            last_day_before(end).alias("last"),
        )
        .count()
        .select(explode(date_range(col("first"), col("last"))).alias("day"), "count")
        .select(col("day").cast("timestamp_ntz"), "count", lit(0))
    )
    deltas = (
        events.filter(~ends_at_midnight)
        .union(carryover_events)
        .groupBy(day.alias("day"), "at")
        .agg(
            F.sum("arrived").alias("arrived"),
            F.sum(expr("arrived - left")).alias("change"),
        )
    )
    # Compute the running sum within each second, then across the seconds of the day. This caps
    # each window partition at a million rows, regardless of the number of runs.
    second_of_day = (col("at") - col("day").cast("timestamp_ntz")).cast("long")
    periods = deltas.withColumns({"second": second_of_day, "rise": col("change")})
    daily_peaks = _merge_periods(_merge_periods(periods, "day", "second"), "day")
    return daily_peaks.selectExpr(
        "day", "arrived AS active_runs", "rise AS peak_runs", "at AS peak_at"
    )


def _merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Aggregate consecutive periods into one per key.

    For each period, ``arrived`` is the number of start events, ``change`` is the net change in
    concurrency, ``rise`` is the peak relative to the period's starting concurrency, and ``at`` is
    the first timestamp of that peak.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    relative_peak = F.sum("change").over(running_window) - col("change") + col("rise")
    return (
        periods.withColumn("rise", relative_peak)
        .groupBy(*keys)
        .agg(
            F.sum("arrived").alias("arrived"),
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            expr("min_by(at, struct(-rise, at)) AS at"),
        )
    )
