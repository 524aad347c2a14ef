"""Compare each query expressible in SQL against its reference SQL run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.messy import write_messy_tables
from tests.support import LARGE_DATA_CONF, assert_same_rows, run_duckdb_sql, settings
from tierhouse.catalog import discover_queries
from tierhouse.crosscheck import load_sql

# These are checked against brute force or error bounds in the other test modules.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_ids",
    "approx_heavy_cities",
    "approx_run_durations",
    "bronze_schema_evolution",
    "daily_catch_up",
    "geo_market_areas",
    "lake_cleanup",
    "late_snapshot_replay",
    "phone_full_e164",
    "run_duration_forecast",
    "run_failure_prediction",
    "state_imputation",
    "type_imputation",
}

# These queries choose an execution plan based on key skew or join input size.
MULTI_PLAN_QUERIES = [
    "bronze_backfill",
    "bronze_column_changes",
    "bronze_compaction",
    "bronze_integrity_audit",
    "bronze_late_records",
    "feed_key_conflicts",
    "feed_missing_ids",
    "feed_snapshot_diff",
    "location_moves",
    "silver_lineage",
    "silver_upsert",
    "type_transitions",
]


def run_selected_queries(request, spark, data_dir: str, test_func) -> dict[str, Future]:
    """Run a test's selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name: str):
        return discover_queries()[name](spark, data_dir).toArrow()

    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    # A half-hour UTC offset with DST exposes results that depend on the session time zone.
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        return run_selected_queries(
            request, spark, data_dir, test_query_matches_its_sql
        )


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    return write_messy_tables(
        tmp_path_factory.mktemp("even"), seed=2, ids=12, hot=False
    )


@pytest.fixture(scope="module")
def shuffled_results(request, spark, even_dir) -> dict[str, Future]:
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_queries(
            request, spark, even_dir, test_without_a_hot_key_or_a_broadcast
        )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_its_sql(data_dir, results, name):
    expected = run_duckdb_sql(data_dir, load_sql(name))
    actual = results[name].result()
    assert expected, "the data must exercise the query"
    assert actual.column_names == list(expected[0])
    assert_same_rows(actual.to_pylist(), expected)


@pytest.mark.parametrize("name", MULTI_PLAN_QUERIES)
def test_without_a_hot_key_or_a_broadcast(even_dir, shuffled_results, name):
    assert_same_rows(
        shuffled_results[name].result().to_pylist(),
        run_duckdb_sql(even_dir, load_sql(name)),
    )


def test_load_sql_raises_for_unknown_query():
    with pytest.raises(KeyError):
        load_sql("no_such_query")
