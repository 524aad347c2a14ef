"""Entry points that run the models on a data directory. Each takes ``(spark, data_dir)``.

The predictive models train on data before a cutoff and score the remaining rows. Actual values are
returned alongside the predictions, so each model can be evaluated from its own output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tierhouse.analytics.maps import get_valid_points
from tierhouse.functions.geo import has_valid_coordinates
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import COORDINATES, KEY
from tierhouse.models.listing_state import predict_states
from tierhouse.models.listing_type import TYPE, predict_types
from tierhouse.models.market_areas import assign_areas
from tierhouse.models.run_duration import forecast_durations
from tierhouse.models.run_failure import predict_failures
from tierhouse.operators.upsert import UPDATE_TIMESTAMP
from tierhouse.runtime import materialize
from tierhouse.sources.inputs import RUNS, SILVER

LISTINGS_TRAINING_CUTOFF = datetime(2025, 4, 10)
RUNS_TRAINING_CUTOFF = datetime(2025, 4, 24)


def type_imputation(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = LISTINGS_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a type, with its confidence, for listings that lack one or were recently updated."""
    silver_df = SILVER.read(spark, data_dir)
    return predict_types(
        *_train_test_split(silver_df, TYPE, training_cutoff, KEY, "name")
    )


def state_imputation(
    spark: SparkSession,
    data_dir: str,
    training_cutoff: datetime = LISTINGS_TRAINING_CUTOFF,
) -> DataFrame:
    """Predict a state for geocoded listings that lack one or were recently updated."""
    geocoded_df = SILVER.read(spark, data_dir).filter(has_valid_coordinates())
    return predict_states(
        *_train_test_split(geocoded_df, "state", training_cutoff, KEY, *COORDINATES)
    )


def geo_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every geocoded listing to one of 20 market areas that ignore political borders."""
    return assign_areas(get_valid_points(SILVER.read(spark, data_dir)))


def run_failure_prediction(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = RUNS_TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent run's failure probability from the data available before it ran."""
    return predict_failures(RUNS.read(spark, data_dir), training_cutoff)


def run_duration_forecast(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = RUNS_TRAINING_CUTOFF
) -> DataFrame:
    """Return actual and predicted durations of recent runs, to spot slow runs and plan capacity."""
    return forecast_durations(RUNS.read(spark, data_dir), training_cutoff)


def _train_test_split(
    silver_df: DataFrame, label: str, training_cutoff: datetime, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, then split into labelled rows updated before the cutoff and all other rows."""
    is_training = isnotnull(label) & (
        col(UPDATE_TIMESTAMP) < timestamp_ntz_lit(training_cutoff)
    )
    df = materialize(
        silver_df.distinct().select(*columns, label, is_training.alias("training"))
    )
    return df.filter("training").drop("training"), df.filter("NOT training").drop(
        "training"
    )
