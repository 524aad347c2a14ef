"""Tests for query plan properties that matter on a cluster: pruning, shuffles and data skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from tests.support import (
    day,
    get_final_plan,
    create_df,
    settings,
    get_shuffle_file_sizes,
)
from tierhouse.catalog import discover_queries
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import FEED_SCHEMA
from tierhouse.operators import running
from tierhouse.operators.history import HistorySpec, build_history
from tierhouse.operators.keyed import has_hot_key, latest_per_key, lookup_join
from tierhouse.operators.successions import value_changes
from tierhouse.plans.bronze import load_snapshot
from tierhouse.plans.silver import run_silver
from tierhouse.runtime import (
    BROADCAST_BYTES,
    CHECKPOINT_DIR_KEY,
    HOT_KEY_ROWS,
    materialize_and_measure,
    new_work_path,
)
from tierhouse.sources.feed import get_snapshot
from tierhouse.sources.inputs import FEED
from tierhouse.sources.tables import Table

ROWS = 30_000

# Lower the AQE thresholds so Spark treats partitions of these small tables as oversized.
TINY_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def make_keyed_df(spark, hot: bool):
    """Build a DataFrame with two rows per key. If `hot`, assign a third of the rows to one key."""
    key_expr = "if(id % 3 = 0, -1, id div 2)" if hot else "id div 2"
    return spark.range(ROWS, numPartitions=8).selectExpr(
        f"{key_expr} AS key", "id AS value"
    )


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("bronze_open_rows", "IsNull(end_timestamp)", 18),
        ("coordinate_audit", "IsNull(end_timestamp)", 4),
        ("gold_rollup", "", 4),
        ("run_outcome_trend", "In(state, [failed,success])", 2),
        ("runs_failed_by_date", "EqualTo(state,failed)", 2),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, name, pushed, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(discover_queries()[name](spark, messy_dir))
    [(filters, schema)] = re.findall(r"PushedFilters: (.*), ReadSchema: (.*)", plan)
    assert pushed in filters
    assert schema.count(":") == columns


def test_snapshot_read_pushes_down_record_number_filter(spark, messy_dir):
    snapshot = get_snapshot(FEED.read(spark, messy_dir), -1)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(snapshot.records)
    assert f"GreaterThanOrEqual(record_no,{snapshot.first_record})" in plan


def test_detects_hot_key_by_row_fraction_or_row_count(spark):
    uniform_df = make_keyed_df(spark, hot=False)
    assert has_hot_key(make_keyed_df(spark, hot=True), ["key"])
    assert not has_hot_key(uniform_df, ["key"])
    assert not has_hot_key(uniform_df.limit(0), ["key"])

    ten_keys_df = uniform_df.selectExpr("value % 10 AS key")
    assert not has_hot_key(ten_keys_df, ["key"])
    with settings(spark, {HOT_KEY_ROWS.setting: "1000"}):
        assert has_hot_key(ten_keys_df, ["key"])
        assert not has_hot_key(uniform_df, ["key"])


def test_latest_per_key_applies_partial_group_limit_before_shuffle(spark):
    plan = get_final_plan(
        latest_per_key(make_keyed_df(spark, hot=True), ["key"], ["value"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(("hot", "shuffles"), [(False, 1), (True, 2)])
def test_build_history_adds_second_shuffle_only_for_hot_key(spark, hot, shuffles):
    df = make_keyed_df(spark, hot).withColumn(
        "at", when(expr("value > 9"), timestamp_ntz_lit(day(0)))
    )
    plan = get_final_plan(
        build_history(df, HistorySpec("key", ("value",)), "at", ["value"])
    )
    assert plan.count("Exchange hashpartitioning") == shuffles


@pytest.mark.usefixtures("as_if_large")
def test_lookup_join_with_aggregate_splits_skewed_partition(spark):
    df = make_keyed_df(spark, hot=True)
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_for_one_key_are_distributed_across_tasks(spark):
    df = make_keyed_df(spark, hot=True).filter("key = -1")
    totals_df = running.with_window_aggregates(
        df, ["key"], ["value"], number=running.sum_before(lit(1))
    )
    partition_stats = (
        totals_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("number"))
        .collect()
    )
    assert len(partition_stats) >= 4
    assert max(max_total for _, _, max_total in partition_stats) == ROWS // 3 - 1


@pytest.mark.usefixtures("as_if_large")
def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = make_keyed_df(spark, hot=False).selectExpr(
        "if(key < 5, 'few', 'most') country", "value"
    )
    table = Table(spark, str(tmp_path), df.schema, partition_by="country")
    with settings(spark, TINY_PARTITIONS):
        table.overwrite(df)
    assert sum("=most/" in path for path in table.read().inputFiles()) >= 4
    assert re.search(
        "PartitionFilters: .*country_key", get_final_plan(table.read_partition("few"))
    )


def test_small_merge_does_not_shuffle_attributes_of_unchanged_rows(spark, tmp_path):
    def make_snapshot(num_changed: int):
        hashes_expr = (
            "transform(sequence(0, 15), part -> sha2(string(16 * id + part), 256))"
        )
        payload_expr = f"array_join({hashes_expr}, '')"
        attribute_exprs = [
            f"{payload_expr} AS name",
            f"if(id < {num_changed}, 'Oru', 'Elby') AS city",
        ]
        df = spark.range(5000).selectExpr(
            "id AS record_no", "string(id) AS id", *attribute_exprs
        )
        return create_df(spark, [], FEED_SCHEMA).unionByName(
            df, allowMissingColumns=True
        )

    def run_day(day_offset: int) -> None:
        load_snapshot(
            make_snapshot(num_changed=10 * day_offset),
            f"{tmp_path}/bronze",
            day(day_offset),
        )
        commit = run_silver(
            spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", day(day_offset)
        )
        assert commit.counts["updated"] == 10 * day_offset

    run_day(0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sizes_before = get_shuffle_file_sizes(spark)
        run_day(1)
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in sizes_before
    )
    assert 0 < shuffle_bytes < 5000 * 1024 / 4


@pytest.mark.usefixtures("as_if_large")
def test_latest_status_scans_once_and_order_lines_shuffle_once(spark, messy_dir):
    assert (
        get_final_plan(discover_queries()["run_latest_status"](spark, messy_dir)).count(
            "FileScan"
        )
        == 1
    )
    plan = get_final_plan(discover_queries()["retail_by_location"](spark, messy_dir))
    assert plan.count("Exchange hashpartitioning(l_orderkey") == 1


@pytest.mark.usefixtures("as_if_large")
def test_calendar_join_respects_session_broadcast_threshold(spark, messy_dir):
    assert "Broadcast" not in get_final_plan(
        discover_queries()["feed_missing_ids"](spark, messy_dir)
    )


def test_value_changes_for_hot_key_are_distributed_across_tasks(spark):
    start_col = when(col("id") < 100, timestamp_ntz_lit(day(0))).otherwise(
        timestamp_ntz_lit(day(1))
    )
    history_df = spark.range(200).select(
        lit("a").alias("key"), start_col.alias("start_timestamp"), "id"
    )
    changes_df = value_changes(history_df, "key", {"id": col("id")})
    rows_per_task = [
        row["count"]
        for row in changes_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 100 * 100
    assert max(rows_per_task) <= sum(rows_per_task) / 2


@pytest.mark.parametrize(
    ("length", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_join_strategy_depends_on_measured_size(spark, length, join):
    lookup_df = spark.range(100).selectExpr(
        "id AS key", f"struct(repeat('x', {length})) AS text"
    )
    with settings(spark, {BROADCAST_BYTES.setting: "50000"}):
        measured = materialize_and_measure(lookup_df)
    assert measured.count == 100
    assert join in get_final_plan(
        lookup_join(make_keyed_df(spark, hot=False), measured.join_side, ["key"])
    )


def test_work_paths_use_session_checkpoint_dir(spark, tmp_path):
    new_work_path(spark, "first")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_DIR_KEY: str(tmp_path)}):
            assert new_work_path(spark, "lake").startswith(f"{tmp_path}/")
