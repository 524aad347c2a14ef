"""Tests for streaming jobs with out-of-order input batches and mid-stream failures."""

import random

import pytest

from tests.support import (
    assert_same_rows,
    day,
    make_feed_record,
    create_df,
    read_table,
    run_duckdb_sql,
    stop_before_commit,
    version,
    write_parquet,
)
from tierhouse.crosscheck import load_sql
from tierhouse.errors import JobError
from tierhouse.listings import BRONZE_SCHEMA, FEED_SCHEMA, GOLD_SCHEMA
from tierhouse.plans.bronze import load_snapshot
from tierhouse.plans.lake import bronze_table, gold_table, silver_table
from tierhouse.plans.validation import get_quarantine_table
from tierhouse.sources.feed import write_landing_json, stream_json
from tierhouse.sources.inputs import FEED, RUNS, SILVER
from tierhouse.streaming import ingest, layers, panels
from tierhouse.streaming.runner import StreamRunner


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, messy_dir, tmp_path):
    """Stream a table in batches, injecting one pre-commit failure for each given table path."""

    def stream_in_batches(table, start_query, failure_paths: list[str]) -> None:
        rows = read_table(messy_dir, table.name)
        random.Random(3).shuffle(rows)
        input_dir = tmp_path / "inbox"
        runner = StreamRunner(str(tmp_path / "checkpoint"))
        input_dir.mkdir()
        failure_paths = [None, *failure_paths, None]
        for i, failure_path in enumerate(failure_paths):
            write_parquet(
                input_dir / f"{i}.parquet", rows[i :: len(failure_paths)], table.schema
            )
            stream_df = spark.readStream.schema(table.schema).parquet(str(input_dir))
            if failure_path:
                with stop_before_commit(failure_path):
                    start_query(stream_df, runner).awaitTermination()
            start_query(stream_df, runner).awaitTermination()

    return stream_in_batches


@pytest.mark.parametrize(
    ("query", "table", "job", "result", "stops"),
    [
        (
            "stream_bronze_history",
            FEED,
            layers.maintain_history,
            bronze_table,
            ["", "/stream_state"],
        ),
        (
            "stream_gold_counts",
            FEED,
            layers.maintain_gold,
            gold_table,
            ["", "/stream_state"],
        ),
        ("stream_silver_upsert", FEED, layers.maintain_silver, silver_table, [""]),
        ("stream_run_trend", RUNS, panels.maintain_trend, panels.trend_table, [""]),
        (
            "stream_run_latest_status",
            RUNS,
            panels.maintain_status,
            panels.status_table,
            ["", "/stream_state"],
        ),
    ],
)
def test_output_is_unaffected_by_arrival_order_and_restarts(
    spark, messy_dir, deliver, target, query, table, job, result, stops
):
    if result is silver_table:
        silver_table(spark, target).adopt(SILVER.path(messy_dir))
    deliver(
        table,
        lambda df, runner: job(df, target, runner),
        [target + suffix for suffix in stops],
    )
    assert_same_rows(
        result(spark, target).read(), run_duckdb_sql(messy_dir, load_sql(query))
    )


def test_validation_stores_and_counts_each_record_exactly_once(
    spark, messy_dir, deliver, target
):
    valid_path, invalid_path, quality_path = paths = [
        f"{target}/{name}" for name in ("valid", "invalid", "quality")
    ]
    deliver(
        FEED,
        lambda df, runner: ingest.validate_and_route_records(df, *paths, runner),
        paths,
    )

    expected = run_duckdb_sql(messy_dir, load_sql("stream_null_gate"))
    assert_same_rows(ingest.get_quality_table(spark, quality_path).read(), expected)
    quarantined_df = (
        get_quarantine_table(spark, invalid_path, FEED_SCHEMA)
        .read()
        .drop("null_fields")
    )
    assert quarantined_df.count() == sum(row["invalid_records"] for row in expected)
    stored_df = ingest.get_record_table(spark, valid_path).read().union(quarantined_df)
    assert_same_rows(stored_df, FEED.read(spark, messy_dir).distinct())


def test_landed_records_are_deduplicated_even_with_new_checkpoint(
    spark, messy_dir, target, tmp_path
):
    rows = read_table(messy_dir, FEED.name)
    landing_dir = str(tmp_path / "landing")
    for checkpoint, batch in [
        ("one", rows[:150]),
        ("one", rows[100:250]),
        ("two", rows[200:]),
    ]:
        write_landing_json(
            create_df(spark, batch, FEED_SCHEMA).coalesce(2), landing_dir
        )
        stream_df = stream_json(spark, landing_dir, files_per_batch=3)
        runner = StreamRunner(str(tmp_path / checkpoint))
        ingest.store_records(stream_df, target, runner).awaitTermination()
    assert_same_rows(
        ingest.get_record_table(spark, target).read(),
        FEED.read(spark, messy_dir).distinct(),
    )


@pytest.mark.parametrize("fold_after", [1, 8])
def test_active_stream_moves_listing_between_gold_groups(
    spark, target, tmp_path, monkeypatch, fold_after
):
    monkeypatch.setattr(layers, "_APPENDS_PER_FOLD", fold_after)

    def land_record(record):
        write_landing_json(
            create_df(spark, [record], FEED_SCHEMA), str(tmp_path / "landing")
        )

    land_record(make_feed_record(1, 1, "a"))
    runner = StreamRunner(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    query = layers.maintain_gold(
        stream_json(spark, str(tmp_path / "landing")), target, runner
    )
    try:
        query.processAllAvailable()
        late_record = make_feed_record(3, 0, "a", landed_at=day(3))
        for record in (make_feed_record(2, 2, "a", city="Oru"), late_record):
            land_record(record)
            query.processAllAvailable()
            [group] = gold_table(spark, target).read().collect()
            assert (group.city, group["count"]) == ("Oru", 1)
    finally:
        query.stop()


def test_late_record_is_merged_into_batch_built_history(spark, target, tmp_path):
    existing_rows = [version("a", 0, 2), version("a", 2, city="Oru"), version(None, 0)]
    bronze_table(spark, target).overwrite(
        create_df(spark, existing_rows, BRONZE_SCHEMA)
    )
    landing_dir = str(tmp_path / "landing")
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    write_landing_json(
        create_df(spark, [make_feed_record(1, 1, "a", city="Late")], FEED_SCHEMA),
        landing_dir,
    )
    layers.maintain_history(
        stream_json(spark, landing_dir), target, runner
    ).awaitTermination()

    expected = [version("a", 0, 1), version("a", 1, 2, city="Late"), *existing_rows[1:]]
    assert_same_rows(bronze_table(spark, target).read(), expected)


def test_rejects_record_older_than_last_batch_run(spark, target, tmp_path):
    for day_offset in (1, 3, 4):
        snapshot_df = create_df(
            spark, [make_feed_record(day_offset, day_offset, "a")], FEED_SCHEMA
        )
        load_snapshot(snapshot_df, target, day(day_offset))
    late_record = make_feed_record(8, 2, "a", city="Late")
    new_record = make_feed_record(9, 5, "b")
    landing_dir = str(tmp_path / "landing")
    runner = StreamRunner(str(tmp_path / "checkpoint"))
    write_landing_json(
        create_df(spark, [late_record, new_record], FEED_SCHEMA), landing_dir
    )
    layers.maintain_history(
        stream_json(spark, landing_dir), target, runner
    ).awaitTermination()

    assert_same_rows(
        bronze_table(spark, target).read(), [version("a", 1), version("b", 5)]
    )
    assert_same_rows(layers.get_rejected_table(spark, target).read(), [late_record])


@pytest.mark.parametrize(
    ("job", "result"),
    [(layers.maintain_history, bronze_table), (layers.maintain_silver, silver_table)],
)
def test_single_record_update_rewrites_one_file(spark, target, tmp_path, job, result):
    landing_dir = str(tmp_path / "landing")
    runner = StreamRunner(str(tmp_path / "checkpoint"))

    def ingest_and_list_files(*records: dict) -> set[str]:
        write_landing_json(create_df(spark, list(records), FEED_SCHEMA), landing_dir)
        job(stream_json(spark, landing_dir), target, runner).awaitTermination()
        return set(result(spark, target).read().inputFiles())

    ingest_and_list_files(
        make_feed_record(1, 0, "a"), make_feed_record(2, 0, "b", country="West")
    )
    files_before = ingest_and_list_files(make_feed_record(3, 0, "c"))
    assert len(files_before) == 3
    assert (
        len(
            files_before
            - ingest_and_list_files(make_feed_record(4, 1, "a", city="Oru"))
        )
        == 1
    )


def test_gold_stream_rejects_table_written_by_batch_job(
    spark, messy_dir, target, tmp_path
):
    gold_table(spark, target).overwrite(create_df(spark, [{"count": 1}], GOLD_SCHEMA))
    with pytest.raises(JobError):
        layers.maintain_gold(
            FEED.stream(spark, messy_dir), target, StreamRunner(str(tmp_path))
        )
