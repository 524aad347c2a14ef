"""Test the models against simple baselines on held-out data, and with minimal training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import assert_same_rows, day, create_df, read_table, collect_rows
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.models import queries
from tierhouse.models.listing_state import predict_states
from tierhouse.models.listing_type import predict_types
from tierhouse.models.market_areas import assign_areas
from tierhouse.models.run_duration import forecast_durations
from tierhouse.models.run_failure import predict_failures
from tierhouse.sources.inputs import RUNS
from tierhouse.sources.run_log import RUN_SCHEMA

LISTING_SCHEMA = (
    "name string, brewery_type string, state string, latitude double, longitude double"
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def unit_vectors(latitudes, longitudes) -> np.ndarray:
    lat_rad = np.radians(np.asarray(latitudes))
    lon_rad = np.radians(np.asarray(longitudes))
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def pairwise_distances_km(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return 6371 * np.arccos(np.clip(left @ right.T, -1, 1))


def load_training_listings(data_dir: str, label_col: str) -> pd.DataFrame:
    silver_pdf = pd.DataFrame(read_table(data_dir, "brewery_silver")).drop_duplicates()
    return silver_pdf[
        silver_pdf[label_col].notna()
        & (silver_pdf.update_timestamp < queries.LISTINGS_TRAINING_CUTOFF)
    ]


def load_training_runs(data_dir: str) -> pd.DataFrame:
    runs_pdf = pd.DataFrame(read_table(data_dir, "dag_run"))
    return runs_pdf[runs_pdf.execution_date < queries.RUNS_TRAINING_CUTOFF]


def assert_centroids_converged(result: pd.DataFrame, num_areas: int) -> None:
    centroids = result[
        ["area", "centre_latitude", "centre_longitude"]
    ].drop_duplicates()
    centroids = centroids.sort_values("area")
    assert list(centroids.area) == list(range(num_areas))
    points = unit_vectors(result.latitude, result.longitude)
    centroids = unit_vectors(centroids.centre_latitude, centroids.centre_longitude)
    distances = pairwise_distances_km(points, centroids)
    assert (
        distances[np.arange(len(points)), result.area] <= distances.min(axis=1) + 0.001
    ).all()
    for area, centroid in enumerate(centroids):
        vector_sum = points[result.area == area].sum(axis=0)
        assert (
            pairwise_distances_km(centroid, vector_sum / np.linalg.norm(vector_sum))
            <= 25
        )


def test_type_imputation_beats_majority_class_baseline(spark, folder):
    result = to_pandas(queries.type_imputation(spark, folder))
    train_pdf = load_training_listings(folder, "brewery_type")
    labelled_pdf = result.dropna(subset="brewery_type")
    assert result.predicted_type.isin(train_pdf.brewery_type).all()
    assert result.confidence.between(0, 1).all()
    baseline = (labelled_pdf.brewery_type == train_pdf.brewery_type.mode()[0]).mean()
    assert (
        labelled_pdf.brewery_type == labelled_pdf.predicted_type
    ).mean() >= baseline + 0.1


def test_state_imputation_is_close_to_nearest_neighbour_baseline(spark, folder):
    result = to_pandas(queries.state_imputation(spark, folder))
    train_pdf = load_training_listings(folder, "state").query(
        "abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude != 0 or longitude != 0)"
    )
    assert result.predicted_state.isin(train_pdf.state).all()
    labelled_pdf = result.dropna(subset="state")
    vectors = [
        unit_vectors(pdf.latitude, pdf.longitude) for pdf in (labelled_pdf, train_pdf)
    ]
    baseline = (
        train_pdf.state.to_numpy()[pairwise_distances_km(*vectors).argmin(axis=1)]
        == labelled_pdf.state
    ).mean()
    assert (
        labelled_pdf.state == labelled_pdf.predicted_state
    ).mean() >= baseline - 0.05


def test_failure_prediction_beats_base_rate(spark, folder):
    result = to_pandas(queries.run_failure_prediction(spark, folder))
    states = load_training_runs(folder).state
    base_rate = (states == "failed").sum() / states.isin(["failed", "success"]).sum()
    assert result.failure_probability.between(0, 1).all()
    brier_score = ((result.failure_probability - result.failed) ** 2).mean()
    assert brier_score <= 0.92 * ((base_rate - result.failed) ** 2).mean()


def test_duration_forecast_beats_per_job_median(spark, folder):
    result = to_pandas(queries.run_duration_forecast(spark, folder))
    train_pdf = load_training_runs(folder).query(
        "state == 'success' and end_date > start_date"
    )
    durations = (train_pdf.end_date - train_pdf.start_date).dt.total_seconds()
    medians = result.dag_id.map(durations.groupby(train_pdf.dag_id).median()).fillna(
        durations.median()
    )
    log_mae = np.log(result.predicted_seconds / result.actual_seconds).abs().mean()
    assert log_mae <= 0.95 * np.log(medians / result.actual_seconds).abs().mean()


def test_market_area_centroids_converge(spark, folder):
    assert_centroids_converged(to_pandas(queries.geo_market_areas(spark, folder)), 20)


@pytest.mark.parametrize(
    ("positions", "step"), [(1, 1), (20, 1), (21, 0.0001), (60, 6)]
)
def test_no_market_area_is_empty(spark, positions, step):
    rows = [
        {"latitude": 60.0, "longitude": 180.0 - n * step} for n in range(positions)
    ] * 2
    areas_df = assign_areas(create_df(spark, rows, "latitude double, longitude double"))
    assert_centroids_converged(to_pandas(areas_df), min(positions, 20))


def test_failure_prediction_does_not_leak_current_or_future_labels(spark, messy_dir):
    runs_df = RUNS.read(spark, messy_dir)
    cutoff = timestamp_ntz_lit(day(0))
    should_flip = (col("execution_date") >= cutoff) & (col("state") == "success")
    flipped_df = runs_df.withColumn(
        "state", when(should_flip, "failed").otherwise(col("state"))
    )
    eval_ids_df = runs_df.filter(col("execution_date") <= cutoff).select("id")
    results = [
        collect_rows(
            predict_failures(df, queries.RUNS_TRAINING_CUTOFF)
            .join(eval_ids_df, "id")
            .drop("failed")
        )
        for df in (runs_df, flipped_df)
    ]
    assert results[0]
    assert_same_rows(*results)


@pytest.mark.parametrize("examples", [0, 1, 4])
def test_listing_models_predict_unless_training_set_is_empty(spark, examples):
    train_row = {
        "name": None,
        "brewery_type": "",
        "state": "Wen",
        "latitude": 50.0,
        "longitude": 10.0,
    }
    train_df = create_df(spark, [train_row] * examples, LISTING_SCHEMA)
    antipode_df = create_df(
        spark,
        [{"name": "🍺 unseen", "latitude": -50.0, "longitude": -170.0}],
        LISTING_SCHEMA,
    )
    type_row = predict_types(train_df, antipode_df).first()
    state_row = predict_states(train_df, antipode_df).first()
    predictions = (
        type_row.predicted_type,
        type_row.confidence,
        state_row.predicted_state,
    )
    assert predictions == (("", 1.0, "Wen") if examples else (None, None, None))


@pytest.mark.parametrize("examples", [0, 1, 3])
def test_run_models_predict_for_unseen_job(spark, examples):
    def make_run(day_offset: int, dag_id: str) -> dict:
        timestamps = {
            "execution_date": day(day_offset),
            "start_date": day(day_offset),
            "end_date": day(day_offset + 0.1),
        }
        return {"id": day_offset, "dag_id": dag_id, "state": "success", **timestamps}

    runs_df = create_df(
        spark,
        [*(make_run(n, "old") for n in range(examples)), make_run(9, "new")],
        RUN_SCHEMA,
    )
    [failure_row] = predict_failures(runs_df, day(5)).collect()
    [duration_row] = forecast_durations(runs_df, day(5)).collect()
    assert 0 < failure_row.failure_probability <= 0.5
    assert duration_row.predicted_seconds == pytest.approx(8640 if examples else 60)


def test_type_model_does_not_truncate_large_vocabulary(spark):
    listings_df = spark.range(270_000).selectExpr(
        "'word' || (id % 90000) AS name", "'type' || (id % 90000 % 4) AS brewery_type"
    )
    predictions_df = predict_types(listings_df, listings_df.distinct())
    assert predictions_df.filter("predicted_type = brewery_type").count() == 90_000


def test_duration_forecast_learns_trend_from_three_years_of_runs(spark):
    def make_run(day_offset: int) -> dict:
        start = day(day_offset)
        duration_seconds = 100 * 1.002**day_offset
        timestamps = {
            "start_date": start,
            "end_date": day(day_offset + duration_seconds / 86400),
        }
        return {
            "id": day_offset,
            "dag_id": "a",
            "state": "success",
            "execution_date": start,
            **timestamps,
        }

    runs_df = create_df(
        spark, [make_run(day_offset) for day_offset in range(-1100, 500)], RUN_SCHEMA
    )
    result = to_pandas(forecast_durations(runs_df, day(0)))
    assert len(result) == 500
    assert np.allclose(result.predicted_seconds, result.actual_seconds, rtol=0.01)
