"""Forecast run durations.

Log duration is modelled as a per-job baseline plus a weekday effect and a linear trend shared by
all jobs. The shared terms are fitted on data centred on each job's mean, so the model has eight
coefficients regardless of the number of jobs.
"""

from __future__ import annotations

import sys
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    percentile_approx,
    weekday,
)

from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.monitoring.runs import DATE, JOB, duration_seconds, succeeded
from tierhouse.operators.keyed import lookup_join

# Fallback prediction when there is no training data.
_DEFAULT_DURATION_SECONDS = 60.0


def forecast_durations(runs: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return actual and predicted seconds for each successful run at or after the cutoff."""
    durations = (
        runs.filter(
            succeeded() & isnotnull(DATE) & (col("end_date") > col("start_date"))
        )
        .select(
            "id", JOB, DATE, duration_seconds().cast("double").alias("actual_seconds")
        )
        .withColumn("log_seconds", log("actual_seconds"))
    )
    is_training = col(DATE) < timestamp_ntz_lit(training_cutoff)
    train_df = durations.filter(is_training)
    forecast_df = durations.filter(~is_training)
    if train_df.isEmpty():
        prediction = lit(_DEFAULT_DURATION_SECONDS)
    else:
        calendar_effect = _fit_calendar_effect(train_df, training_cutoff)
        # Use the median so that an occasional stuck run does not inflate the baseline.
        baseline = percentile_approx(
            col("log_seconds") - calendar_effect, 0.5, 1000
        ).alias("level")
        global_baseline = train_df.agg(baseline).first().level
        forecast_df = lookup_join(
            forecast_df, train_df.groupBy(JOB).agg(baseline), [JOB]
        )
        seconds = exp(coalesce("level", lit(global_baseline)) + calendar_effect)
        # Clamp the result: a trend extrapolated over centuries can overflow or underflow a double.
        lower_bound = lit(sys.float_info.min)
        upper_bound = lit(sys.float_info.max)
        prediction = least(greatest(seconds, lower_bound), upper_bound)
    return forecast_df.select(
        "id", JOB, "actual_seconds", prediction.alias("predicted_seconds")
    )


def _fit_calendar_effect(train_df: DataFrame, origin: datetime) -> Column:
    """Fit the weekday and trend effects on log duration and return their sum as an expression."""
    trend = datediff(col(DATE).cast("date"), lit(origin.date()))
    weekday_indicators = [(weekday(DATE) == day).cast("int") for day in range(7)]
    features = [trend, *weekday_indicators]

    job_means = train_df.groupBy(JOB).agg(
        avg("log_seconds").alias("usual"),
        array(*map(avg, features)).alias("usual_terms"),
    )
    centred_features = [
        feature - col("usual_terms")[i] for i, feature in enumerate(features)
    ]
    features_df = lookup_join(train_df, job_means, [JOB], "inner").select(
        array_to_vector(array(*centred_features)).alias("features"),
        (col("log_seconds") - col("usual")).alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=1e-3).fit(features_df)
    return sum(
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray())
    )
