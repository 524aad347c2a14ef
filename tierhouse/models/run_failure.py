"""Predict a run's failure probability from its job's earlier outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
)

from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.monitoring.runs import DATE, JOB, dated_outcomes, failed
from tierhouse.operators.keyed import has_hot_key, lookup_join
from tierhouse.operators.running import previous, sum_before, with_window_aggregates
from tierhouse.runtime import materialize

# Smoothing weight: a job's own history outweighs the overall failure rate after this many runs.
_PRIOR_RUNS = 10


def predict_failures(runs: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on finished runs before the cutoff and predict ``failure_probability`` for the rest.

    Failures come in streaks, and some jobs fail more often than others. A logistic regression
    combines these two features, each computed only from runs with a strictly earlier execution
    date.
    """
    outcomes = dated_outcomes(runs).select("id", JOB, DATE, failed().alias("failed"))
    is_training = col(DATE) < timestamp_ntz_lit(training_cutoff)
    train_df = outcomes.filter(is_training)
    num_runs, num_failures = train_df.agg(count("*"), count_if("failed")).first()
    overall_rate = (num_failures + 1) / (num_runs + 2)
    features_df = materialize(
        lookup_join(
            outcomes, _historical_failure_rates(outcomes, overall_rate), [JOB, DATE]
        )
    )

    has_both_classes = 0 < num_failures < num_runs
    probability = (
        _fit_logistic_regression(features_df.filter(is_training))
        if has_both_classes
        else col("job_rate")
    )
    return features_df.filter(~is_training).select(
        "id", JOB, "failed", probability.alias("failure_probability")
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression."""
    job_log_odds = log(col("job_rate") / (1 - col("job_rate")))
    previous_rate = col("previous_rate")
    features = [job_log_odds, previous_rate, job_log_odds * previous_rate]
    features_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("failed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(features_df)
    weighted_features = (
        feature * float(coef)
        for feature, coef in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-(model.intercept + sum(weighted_features))))


def _historical_failure_rates(outcomes: DataFrame, overall_rate: float) -> DataFrame:
    """Return failure rates per job and date: the previous date's, and smoothed over all earlier."""
    counts_by_date = outcomes.groupBy(JOB, DATE).agg(
        count("*").alias("runs"), count_if("failed").alias("failures")
    )
    rate = (col("failures") / col("runs")).alias("rate")
    windowed_df = with_window_aggregates(
        counts_by_date,
        [JOB],
        [DATE],
        has_hot_key(outcomes, [JOB]),
        earlier_runs=sum_before(col("runs")),
        earlier_failures=sum_before(col("failures")),
        previous=previous(struct(DATE, rate)),
    )
    job_rate = (col("earlier_failures") + _PRIOR_RUNS * overall_rate) / (
        col("earlier_runs") + _PRIOR_RUNS
    )
    previous_rate = coalesce("previous.rate", lit(overall_rate))
    return windowed_df.select(
        JOB, DATE, job_rate.alias("job_rate"), previous_rate.alias("previous_rate")
    )
