"""Tests for out-of-order runs, recovery, schema evolution, publishing and lake cleanup."""

import json
import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    make_feed_record,
    create_df,
    make_listing,
    read_table,
    request,
    collect_rows,
    run_duckdb_sql,
    stop_before_commit,
    version,
    write_parquet,
)
from tierhouse.analytics.consistency import reconcile_gold_counts
from tierhouse.crosscheck import load_sql
from tierhouse.errors import (
    DuplicateKeyError,
    EmptyDataError,
    IncompleteFetchError,
    JobError,
    LateRunError,
)
from tierhouse.listings import BRONZE_SCHEMA, FEED_SCHEMA, FIELDS, SILVER_SCHEMA
from tierhouse.plans import gold, maintenance, queries, views
from tierhouse.plans.bronze import load_backlog, load_snapshot
from tierhouse.plans.catch_up import catch_up, journal_table
from tierhouse.plans.cleanup import clean_up, expired_table
from tierhouse.plans.daily import run_daily
from tierhouse.plans.lake import (
    LAYERS,
    LakePaths,
    bronze_table,
    gold_table,
    silver_table,
)
from tierhouse.plans.landing import new_fields_table
from tierhouse.plans.release import release_quarantine
from tierhouse.plans.replay import replay_late_snapshots
from tierhouse.plans.validation import get_quarantine_table, split_silver
from tierhouse.sources.api import REQUEST_LOG_SCHEMA, RecordedApi


@pytest.fixture
def paths(tmp_path) -> LakePaths:
    return LakePaths.under(str(tmp_path))


@pytest.fixture
def layers(paths) -> tuple[str, str, str]:
    return paths.bronze, paths.silver, paths.gold


@pytest.fixture
def run(spark, paths, tmp_path):
    """Return a function that runs the daily pipeline for one day with the given API records."""

    def run_day(
        day_offset: int,
        *records: dict,
        extra_requests: tuple[dict, ...] = (),
        **options,
    ):
        request_log = [request(1, 1, list(records)), request(1, 2, []), *extra_requests]
        source = RecordedApi(
            write_parquet(tmp_path / "log", request_log, REQUEST_LOG_SCHEMA)
        )
        return run_daily(spark, source, paths, day(day_offset), **options)

    return run_day


def moves(spark, *cities: str):
    """Build a feed with one record per day for listing "a", using the given cities in order."""
    records = [make_feed_record(i, i, "a", city=city) for i, city in enumerate(cities)]
    return create_df(spark, records, FEED_SCHEMA)


def read_cities(table) -> list:
    return sorted(row.city for row in table.read().collect())


def test_jobs_fail_on_late_snapshot_instead_of_skipping_it(spark, paths, layers, run):
    run(5, make_listing("a")).raise_on_failure()
    with pytest.raises(LateRunError):
        catch_up(moves(spark, "Oru"), *layers)
    with pytest.raises(LateRunError):
        load_backlog(moves(spark, "Oru"), paths.bronze)
    assert isinstance(
        run_daily(spark, RecordedApi("nowhere"), paths, day(4)).error, LateRunError
    )
    assert not journal_table(spark, paths.bronze).exists()
    assert_same_rows(bronze_table(spark, paths.bronze).read(), [version("a", 5)])


def test_catch_up_after_backfill_and_rollback_journals_only_its_own_runs(spark, layers):
    feed_df = moves(spark, "A", "B", "C", "C")
    load_backlog(feed_df, layers[0])
    backfilled_df = bronze_table(spark, layers[0]).read()
    maintenance.roll_back(spark, layers[0], day(1.9))
    assert sorted(map(tuple, catch_up(feed_df, *layers).collect())) == [
        (day(2), 1, 1, 1, 0, 1, 0, True),
        (day(3), 0, 0, 0, 0, 1, 0, True),
    ]
    assert_same_rows(bronze_table(spark, layers[0]).read(), backfilled_df)


def test_catch_up_fails_when_silver_was_not_rolled_back(spark, layers):
    catch_up(moves(spark, "A", "Wrong"), *layers)
    maintenance.roll_back(spark, layers[0], day(0))
    with pytest.raises(JobError, match="roll both layers back"):
        catch_up(moves(spark, "A", "B"), *layers)
    assert journal_table(spark, layers[0]).size() == 1


def test_run_without_updates_rewrites_no_files(spark, paths, run):
    def list_data_files() -> set[str]:
        tables = (bronze_table(spark, paths.bronze), silver_table(spark, paths.silver))
        return {path for table in tables for path in table.read().inputFiles()}

    run(0, make_listing("a"), make_listing("w", country="West"))
    initial_files = list_data_files()
    run(1, make_listing("a"))
    assert list_data_files() == initial_files
    report = run(2, make_listing("a"), make_listing("b"))
    assert [step.row_count for step in report.steps] == [3, 3, 0, 2]
    assert list_data_files() > initial_files
    run(3, make_listing("w", country="West", city="Oru"))
    assert {"=West/" in path for path in initial_files - list_data_files()} == {True}


def test_jobs_can_reject_incomplete_fetch_and_duplicate_ids(spark, paths, layers, run):
    report = run(
        0,
        make_listing("a"),
        extra_requests=(request(2, 1, None, status=None),),
        needs_all=True,
    )
    assert isinstance(report.error, IncompleteFetchError)
    report = run(0, make_listing("a"), make_listing("a"), refuse_repeats=True)
    assert isinstance(report.error, DuplicateKeyError)
    duplicated_df = moves(spark, "A").union(moves(spark, "A"))
    with pytest.raises(DuplicateKeyError):
        catch_up(duplicated_df, *layers, refuse_repeats=True)
    with pytest.raises(DuplicateKeyError):
        load_backlog(duplicated_df, paths.bronze, refuse_repeats=True)
    assert not bronze_table(spark, paths.bronze).exists()


def make_daily_change_feed(spark, listings: int, days: int):
    """Build a feed of full daily snapshots in which listing n changes city on day n."""
    records = [
        make_feed_record(
            day_offset * listings + n,
            day_offset,
            str(n),
            city="Oru" if n <= day_offset else "Elby",
        )
        for day_offset in range(days)
        for n in range(listings)
    ]
    return create_df(spark, records, FEED_SCHEMA)


def test_catch_up_rewrites_only_changed_listings(spark, paths, layers, run):
    run(-1, *(make_listing(str(n)) for n in range(100)))
    journal_df = catch_up(make_daily_change_feed(spark, listings=100, days=3), *layers)
    assert {row[1:] for row in journal_df.collect()} == {(1, 1, 0, 1, 100, 0, True)}
    for table in (bronze_table(spark, paths.bronze), silver_table(spark, paths.silver)):
        assert (
            max(table_run.counts["rows"] for table_run in table.latest().runs[1:]) <= 4
        )
        assert table.size() == table.read().count()


def test_catch_up_is_unaffected_by_compaction_between_runs(
    spark, paths, layers, run, monkeypatch
):
    monkeypatch.setattr("tierhouse.sources.tables.VERSIONS_PER_FOLD", 3)
    run(-1, *(make_listing(str(n)) for n in range(5)))
    journal_df = catch_up(make_daily_change_feed(spark, listings=5, days=2), *layers)
    assert {row[1:] for row in journal_df.collect()} == {(1, 1, 0, 1, 5, 0, True)}
    assert read_cities(silver_table(spark, paths.silver)) == 3 * ["Elby"] + 2 * ["Oru"]


def test_replay_rewrites_only_changed_listings(spark, paths, run):
    for day_offset in (-1, 2):
        run(day_offset, *(make_listing(str(n)) for n in range(100)))
    assert (
        len(
            replay_late_snapshots(
                make_daily_change_feed(spark, listings=100, days=2), paths
            )
        )
        == 3
    )
    bronze = bronze_table(spark, paths.bronze)
    silver = silver_table(spark, paths.silver)
    assert (read_cities(bronze), read_cities(silver)) == (
        102 * ["Elby"] + 2 * ["Oru"],
        100 * ["Elby"],
    )
    for table in (bronze, silver):
        assert (
            max(table_run.counts["rows"] for table_run in table.latest().runs[1:]) <= 4
        )


def test_replay_matches_in_order_processing(spark, messy_dir):
    bronze, silver = (
        read_table(messy_dir, f"brewery_{layer}") for layer in ("bronze", "silver")
    )
    landed_records = [
        {**row, "record_no": (row["fetch_id"], row["page"], row["position"])}
        for row in run_duckdb_sql(messy_dir, load_sql("raw_landing"))
    ]
    snapshots = brute_force.split_snapshots(read_table(messy_dir, "brewery_feed"))
    # The API fetch shares a timestamp with a snapshot, so it sorts between that one and the next.
    for run_time, records in sorted(
        [*snapshots, (day(2), landed_records)], key=lambda batch: batch[0]
    ):
        brute_force.merge(bronze, records, run_time)
        brute_force.refresh_silver(silver, bronze, run_time)
    for row in bronze:
        timestamps = [
            silver_row["update_timestamp"]
            for silver_row in silver
            if silver_row["id"] == row["id"]
        ]
        row.update(
            silver_rows=len(timestamps), silver_updated_at=max(timestamps, default=None)
        )
    assert_same_rows(queries.late_snapshot_replay(spark, messy_dir, day(2)), bronze)


def test_interrupted_replay_resumes_and_is_idempotent(spark, paths, run):
    bronze = bronze_table(spark, paths.bronze)
    silver = silver_table(spark, paths.silver)
    run(3, make_listing("a", city="B"), make_listing("gone"))
    run(4, make_listing("a", city="C"), close_absent=True)
    feed_df = moves(spark, "A", "B")
    with stop_before_commit(paths.bronze):
        replay_late_snapshots(feed_df, paths)
    with stop_before_commit(paths.silver):
        replay_late_snapshots(feed_df, paths)
    assert [
        replayed_run.time for replayed_run in replay_late_snapshots(feed_df, paths)
    ] == [day(1), day(3), day(4)]

    periods = {"A": (0, 1), "B": (1, 4), "C": (4, None)}
    expected = [version("a", *period, city=city) for city, period in periods.items()]
    assert_same_rows(bronze.read(), [*expected, version("gone", 3, 4)])
    assert read_cities(gold_table(spark, paths.gold)) == ["C", "Elby"]
    final_commits = bronze.latest(), silver.latest()
    assert replay_late_snapshots(feed_df, paths) == []
    assert (bronze.latest(), silver.latest()) == final_commits


def test_replay_requires_source_records_for_runs_it_rolls_back(spark, paths, layers):
    feed_df = moves(spark, "A", "B")
    catch_up(feed_df.filter("record_no = 1"), *layers)
    with pytest.raises(JobError, match="lacks the records"):
        replay_late_snapshots(feed_df.filter("record_no = 0"), paths)
    assert read_cities(bronze_table(spark, paths.bronze)) == ["B"]
    replay_late_snapshots(feed_df, paths)
    assert read_cities(bronze_table(spark, paths.bronze)) == ["A", "B"]
    assert journal_table(spark, paths.bronze).read().count() == 0


def test_layers_roll_back_together_and_accept_new_runs(spark, paths, layers, run):
    run(0, make_listing("a"), make_listing("same", city="Oru"))
    run(1, make_listing("a", city="Wrong"), make_listing("b"))
    with pytest.raises(EmptyDataError):
        maintenance.roll_back_layers(spark, *layers, day(-1))
    for _ in range(2):
        maintenance.roll_back_layers(spark, *layers, day(0.5))
        silver_df = (
            silver_table(spark, paths.silver)
            .read()
            .select("id", "city", "update_timestamp")
        )
        assert sorted(silver_df.collect()) == [
            ("a", "Elby", day(0.5)),
            ("same", "Oru", day(0)),
        ]
    run(1, make_listing("a", city="Oru")).raise_on_failure()
    assert read_cities(gold_table(spark, paths.gold)) == ["Oru"]


def test_interrupted_quarantine_release_does_not_lose_or_duplicate_rows(
    spark, paths, tmp_path
):
    bronze = bronze_table(spark, paths.bronze)
    valid = silver_table(spark, f"{tmp_path}/valid")
    quarantine = get_quarantine_table(spark, paths.quarantine, SILVER_SCHEMA)
    bronze.overwrite(create_df(spark, [version("a", 0, 1, city=" Oru")], BRONZE_SCHEMA))
    rows = [
        make_listing(key, city=None, update_timestamp=day(2)) for key in ("a", "a", "b")
    ]
    silver_table(spark, paths.silver).overwrite(create_df(spark, rows, SILVER_SCHEMA))
    split_silver(spark, paths.silver, valid.path, paths.quarantine)

    def run_release() -> int:
        return release_quarantine(
            spark, paths.bronze, valid.path, paths.quarantine, paths.gold
        )

    with stop_before_commit(paths.quarantine):
        run_release()
    bronze.append(create_df(spark, [version("b", 3)], BRONZE_SCHEMA))
    assert (run_release(), read_cities(valid), quarantine.size()) == (
        2,
        ["Oru", "Oru"],
        1,
    )
    assert (run_release(), run_release(), read_cities(valid)) == (
        1,
        0,
        ["Elby", "Oru", "Oru"],
    )


def test_new_fields_are_tracked_from_first_non_empty_value(spark, paths, run):
    run(0, make_listing("a"), make_listing("b"))
    run(
        1,
        make_listing("a", taps=4),
        make_listing("b", taps="", Taps=None),
        track_new_fields=True,
    )
    assert new_fields_table(spark, paths.landing).read().collect() == [("taps", 2)]
    load_snapshot(
        create_df(spark, [make_feed_record(1, 2, "a")], FEED_SCHEMA),
        paths.bronze,
        day(2),
    )
    run(3, make_listing("a", taps=4, Taps=[1]), make_listing("b")).raise_on_failure()
    run(4, make_listing("a", Taps=[1], taps="4")).raise_on_failure()

    versions = (
        bronze_table(spark, paths.bronze)
        .read()
        .orderBy("id", "start_timestamp")
        .collect()
    )
    assert [(row.id, row.end_timestamp, row.new_fields) for row in versions] == [
        ("a", day(1), None),
        ("a", day(3), {"taps": "4"}),
        ("a", None, {"taps": "4", "Taps": "[1]"}),
        ("b", None, None),
    ]


def test_schema_evolution_matches_reference_merge(spark, data_dir):
    objects_by_page = {
        (row["fetch_id"], row["page"]): row["objects"]
        for row in run_duckdb_sql(data_dir, load_sql("_answers"))
    }
    records = run_duckdb_sql(data_dir, load_sql("raw_landing"))
    for record in records:
        payload = json.loads(
            objects_by_page[record["fetch_id"], record["page"]][record["position"] - 1]
        )
        new_fields = {
            key: (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
            for key, value in payload.items()
            if key not in FIELDS and value is not None
        }
        # Pack the new fields into the street value so the reference merge also compares them.
        record["street"] = (
            (record["street"], new_fields) if new_fields else record["street"]
        )
        record["record_no"] = (record["fetch_id"], record["page"], record["position"])
    brute_force.merge(
        bronze := read_table(data_dir, "brewery_bronze"), records, queries.RUN_TIME
    )

    expected = []
    for row in bronze:
        street, new_fields = (
            row["street"] if isinstance(row["street"], tuple) else (row["street"], {})
        )
        for field, value in new_fields.items() or [(None, None)]:
            expected.append({**row, "street": street, "field": field, "value": value})
    assert any(row["field"] for row in expected)
    assert_same_rows(queries.bronze_schema_evolution(spark, data_dir), expected)


def test_all_gold_jobs_refresh_published_path(spark, paths, run, tmp_path):
    def read_published_rows() -> list[tuple]:
        rows = pq.read_table(tmp_path / "published").to_pylist()
        return [(row["country"], row["city"], row["count"]) for row in rows]

    run(0, make_listing("a", country="01"))
    gold.run_gold(
        spark, paths.silver, paths.gold, published_path=f"{tmp_path}/published"
    )
    run(1, make_listing("b", country="01"))
    assert read_published_rows() == [("01", "Elby", 2)]
    snapshot_df = create_df(
        spark, [make_feed_record(1, 2, "c", country="01")], FEED_SCHEMA
    )
    load_snapshot(snapshot_df, paths.bronze, day(2))
    gold.refresh_country(spark, paths.bronze, paths.gold, "01")
    assert read_published_rows() == [("01", "Elby", 3)]
    with pytest.raises(JobError):
        gold_table(spark, f"{tmp_path}/other").publish_at(paths.silver)


def test_reconciliation_detects_stale_gold(spark, paths, run):
    run(0, make_listing("a"))
    run(1, make_listing("a", city="Oru"), make_listing(None, city="Oru"))
    layer_dfs = (
        gold_table(spark, paths.gold).read(),
        bronze_table(spark, paths.bronze).read(),
    )
    assert {
        row.city: row.excess for row in reconcile_gold_counts(*layer_dfs).collect()
    } == {
        "Elby": 1,
        "Oru": -2,
    }


def test_drill_through_prunes_other_country_partitions(spark, paths, run, tmp_path):
    run(
        0,
        make_listing("a"),
        make_listing("b", city="Oru"),
        make_listing("c", country="OST"),
    )
    views.register_layer_views(spark, silver=paths.silver, gold=paths.gold)
    other_country_files = list(tmp_path.glob("[sg]*/write=*/country_key=OST/*.parquet"))
    assert len(other_country_files) == 2
    for path in other_country_files:
        path.write_text("Corrupted on purpose.")
    assert sorted(
        tuple(row)[-4:] for row in views.drill_through(spark, "Ost").collect()
    ) == [
        (2, 2, 1, 1),
        (2, 2, 1, 1),
    ]


def test_deleting_expired_paths_preserves_all_rows(spark, paths, run):
    for day_offset, key in enumerate("abca"):
        run(day_offset, make_listing(key, name=str(day_offset)))
    with stop_before_commit(paths.silver):
        run(4, make_listing("d"))
    tables = {
        layer: LAYERS[layer](spark, getattr(paths, layer))
        for layer in ("bronze", "silver")
    }
    rows_before = {name: collect_rows(table.read()) for name, table in tables.items()}

    cleanup_report = clean_up(spark, tables, timedelta(days=1)).collect()
    assert [
        (stats.files_before, stats.files_after, stats.expired_writes)
        for stats in cleanup_report
    ] == [
        (5, 2, 0),
        (3, 1, 0),
    ]
    assert all(
        stats.expired_bytes for stats in clean_up(spark, tables, timedelta(0)).collect()
    )
    for name, table in tables.items():
        for row in expired_table(spark, table.path).read().collect():
            shutil.rmtree(row.path)
        assert table.unused_folders() == []
        assert_same_rows(table.read(), rows_before[name])
