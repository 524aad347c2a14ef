"""Tests for the batch jobs on persisted tables: validation, run reports and failure recovery."""

import logging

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
    stop_before_commit,
    version,
    write_parquet,
)
from tierhouse.errors import (
    ConcurrentWriteError,
    DuplicateKeyError,
    EmptyDataError,
    IncompleteFetchError,
    InvalidRowsError,
    JobError,
    MissingTableError,
)
from tierhouse.listings import BRONZE_SCHEMA, FEED_SCHEMA, RECORD_SCHEMA, SILVER_SCHEMA
from tierhouse.operators import history
from tierhouse.plans import gold, maintenance, queries
from tierhouse.plans.bronze import load_backlog, load_snapshot
from tierhouse.plans.catch_up import catch_up, journal_table
from tierhouse.plans.daily import OnInvalid, run_daily
from tierhouse.plans.lake import LakePaths, bronze_table, gold_table, silver_table
from tierhouse.plans.silver import get_conflict_table, rebuild_silver, run_silver
from tierhouse.plans.validation import (
    get_quarantine_table,
    run_validation,
    split_silver,
)
from tierhouse.sources.api import REQUEST_LOG_SCHEMA, RecordedApi


@pytest.fixture
def paths(tmp_path) -> LakePaths:
    return LakePaths.under(str(tmp_path))


@pytest.fixture
def run(spark, paths, tmp_path):
    """Return a function that runs the daily pipeline for a given day and set of API records."""

    def run_day(
        day_offset: int, records: list[dict], on_invalid=OnInvalid.STOP, complete=True
    ):
        request_log = [
            request(1, 1, records),
            request(1, 2, [], status=200 if complete else 500),
        ]
        source = RecordedApi(
            write_parquet(
                tmp_path / f"log{day_offset}", request_log, REQUEST_LOG_SCHEMA
            )
        )
        return run_daily(spark, source, paths, day(day_offset), on_invalid)

    return run_day


def get_step_outcomes(report) -> list[tuple]:
    return [(step.state, step.row_count) for step in report.steps]


def read_city_counts(spark, paths) -> dict:
    return {
        row.city: row["count"] for row in gold_table(spark, paths.gold).read().collect()
    }


def write_bronze(spark, paths, rows) -> None:
    bronze_table(spark, paths.bronze).overwrite(create_df(spark, rows, BRONZE_SCHEMA))


def test_consecutive_daily_runs_update_all_layers(spark, paths, run):
    run(
        0, [make_listing("a"), make_listing("b"), make_listing("gone")]
    ).raise_on_failure()
    report = run(
        1, [make_listing("a"), make_listing("b", city=" Oru "), make_listing("c")]
    )

    assert get_step_outcomes(report) == [
        ("success", 5),
        ("success", 4),
        ("success", 0),
        ("success", 2),
    ]
    assert read_city_counts(spark, paths) == {"Elby": 3, "Oru": 1}
    update_timestamps = {
        row.id: row.update_timestamp
        for row in silver_table(spark, paths.silver).read().collect()
    }
    assert update_timestamps == {"a": day(0), "gone": day(0), "b": day(1), "c": day(1)}


def test_failed_validation_leaves_gold_unchanged(spark, paths, run):
    run(0, [make_listing("a")])
    report = run(1, [make_listing("a", city="Oru"), make_listing("b", state=None)])
    assert get_step_outcomes(report) == [
        ("success", 3),
        ("success", 2),
        ("failed", 1),
        ("upstream_failed", None),
    ]
    assert read_city_counts(spark, paths) == {"Elby": 1}
    with pytest.raises(InvalidRowsError, match=f"1 rows of {paths.silver}"):
        report.raise_on_failure()


def test_incomplete_fetch_fails_at_bronze(spark, paths, run):
    report = run(0, [make_listing("a")], complete=False)
    assert get_step_outcomes(report) == [("failed", None)] + 3 * [
        ("upstream_failed", None)
    ]
    assert isinstance(report.error, IncompleteFetchError)
    assert not bronze_table(spark, paths.bronze).exists()


def test_empty_fetch_fails_at_silver(run):
    assert get_step_outcomes(run(0, []))[:2] == [("success", 0), ("failed", None)]


@pytest.mark.parametrize(
    ("policy", "stored"), [(OnInvalid.QUARANTINE, 3), (OnInvalid.REJECT, 2)]
)
def test_invalid_rows_are_quarantined(spark, paths, run, policy, stored):
    report = run(
        0,
        [make_listing("a"), make_listing("b", city=""), make_listing(None, state=None)],
        policy,
    )
    assert get_step_outcomes(report)[1] == ("success", stored)
    assert read_city_counts(spark, paths) == {"Elby": 1, "": 1}
    quarantined_rows = (
        get_quarantine_table(spark, paths.quarantine, RECORD_SCHEMA[:1])
        .read()
        .collect()
    )
    assert list(map(tuple, quarantined_rows)) == [(None, "id,state")]


@pytest.mark.parametrize("policy", [OnInvalid.QUARANTINE, OnInvalid.REJECT])
def test_run_fails_when_no_valid_rows_remain(spark, paths, run, policy):
    assert isinstance(run(0, [make_listing(None)], policy).error, EmptyDataError)
    assert not gold_table(spark, paths.gold).exists()


def test_run_recovers_from_interruption_at_each_layer(spark, paths, run):
    run(0, [make_listing("a")])
    records = [make_listing("a", city="Oru"), make_listing(None)]
    for layer_path in (paths.landing, paths.bronze, paths.silver, paths.gold):
        with stop_before_commit(layer_path):
            run(1, records, OnInvalid.QUARANTINE)
        assert read_city_counts(spark, paths) == {"Elby": 1}
    reports = [run(1, records, OnInvalid.QUARANTINE) for _ in range(2)]

    assert reports[0] == reports[1]
    expected = [version("a", 0, 1), version("a", 1, city="Oru"), version(None, 1)]
    assert_same_rows(bronze_table(spark, paths.bronze).read(), expected)
    assert silver_table(spark, paths.silver).read().count() == 2
    assert read_city_counts(spark, paths) == {"Oru": 1}


def test_silver_requires_open_bronze_rows(spark, paths):
    with pytest.raises(MissingTableError):
        run_silver(spark, paths.bronze, paths.silver, day(1))
    write_bronze(spark, paths, [version("a", 0, 1)])
    with pytest.raises(EmptyDataError):
        run_silver(spark, paths.bronze, paths.silver, day(1))


def test_silver_reports_ids_with_conflicting_versions(spark, paths):
    write_bronze(spark, paths, [version("a", 0), version("b", 0)])
    run_silver(spark, paths.bronze, paths.silver, day(0))
    id_name_pairs = [("a", "One"), ("a", "Other"), ("b", "Same"), ("b", " Same")]
    write_bronze(
        spark, paths, [version(key, 1, name=name) for key, name in id_name_pairs]
    )
    run_silver(spark, paths.bronze, paths.silver, day(1))
    silver_rows = silver_table(spark, paths.silver).read().collect()
    assert {row.id: row.name for row in silver_rows} == {"a": "Mill", "b": "Same"}
    assert_same_rows(get_conflict_table(spark, paths.silver).read(), [{"id": "a"}])


def test_empty_silver_passes_validation_but_fails_gold(spark, paths, caplog):
    silver_table(spark, paths.silver).overwrite(create_df(spark, [], SILVER_SCHEMA))
    with caplog.at_level(logging.INFO, "tierhouse"):
        assert tuple(run_validation(spark, paths.silver).first()) == (0,) * 7 + (True,)
    assert "0 invalid rows" in caplog.text
    with pytest.raises(EmptyDataError):
        gold.run_gold(spark, paths.silver, paths.gold)


def test_union_of_valid_and_quarantined_rows_equals_silver(spark, messy_dir, tmp_path):
    paths = queries.create_seeded_lake(spark, messy_dir)
    split_silver(spark, paths.silver, str(tmp_path), paths.quarantine)
    quarantined_df = (
        get_quarantine_table(spark, paths.quarantine, SILVER_SCHEMA)
        .read()
        .drop("null_fields")
    )
    combined_df = silver_table(spark, str(tmp_path)).read().unionByName(quarantined_df)
    assert_same_rows(combined_df, read_table(messy_dir, "brewery_silver"))


def test_snapshot_is_validated_before_any_write(spark, paths):
    duplicates_df = create_df(
        spark, [make_feed_record(1, 0, "a"), make_feed_record(2, 0, "a")], FEED_SCHEMA
    )
    with pytest.raises(DuplicateKeyError):
        load_snapshot(duplicates_df, paths.bronze, day(0), refuse_repeats=True)
    with pytest.raises(EmptyDataError):
        load_snapshot(duplicates_df.limit(0), paths.bronze, day(0), close_absent=True)
    assert not bronze_table(spark, paths.bronze).exists()

    unique_records = [
        make_feed_record(n, 0, key)
        for n, key in enumerate(["a", "a ", "A", None, None])
    ]
    commit = load_snapshot(
        create_df(spark, unique_records, FEED_SCHEMA),
        paths.bronze,
        day(0),
        refuse_repeats=True,
    )
    assert commit.counts["inserted"] == 5


def test_load_backlog_is_idempotent_and_reapplies_after_rollback(spark, paths):
    records = [make_feed_record(n, n, "a", name=str(n)) for n in range(3)] + [
        make_feed_record(9, 0, None)
    ]
    feed_df = create_df(spark, records, FEED_SCHEMA)
    first_commit = load_backlog(feed_df, paths.bronze)
    full_history_df = bronze_table(spark, paths.bronze).read()
    assert load_backlog(feed_df, paths.bronze) == first_commit

    maintenance.roll_back(spark, paths.bronze, day(0.5))
    restored_rows = [version("a", 0, name="0"), version(None, 0)]
    assert_same_rows(bronze_table(spark, paths.bronze).read(), restored_rows)
    load_backlog(feed_df, paths.bronze)
    assert_same_rows(bronze_table(spark, paths.bronze).read(), full_history_df)


def test_compaction_reports_skipped_ids(spark, paths, tmp_path):
    compactable_rows = [
        version("a", 0, 1),
        version("a", 0, 1),
        version("a", 2, 3, name=" Mill", street="1"),
    ]
    write_bronze(spark, paths, [*compactable_rows, version("b", 0), version("b", 0, 1)])
    target_path = str(tmp_path / "compacted")
    maintenance.compact(spark, paths.bronze, target_path)
    [period] = maintenance.compacted_table(spark, target_path).read().collect()
    assert (period.id, period.valid_from, period.valid_to, period.versions) == (
        "a",
        day(0),
        day(3),
        2,
    )
    assert_same_rows(
        maintenance.skipped_keys_table(spark, target_path).read(), [{"id": "b"}]
    )


def test_incremental_gold_drops_empty_groups_and_rejects_overlapping_refresh(
    spark, paths
):
    write_bronze(spark, paths, [version("a", 0, 2), version("a", 2, city="Oru")])
    gold.rebuild_as_of(spark, paths.bronze, paths.gold, day(1))
    gold.refresh_incrementally(spark, paths.bronze, paths.gold, day(1), day(3))
    with pytest.raises(JobError):
        gold.refresh_incrementally(spark, paths.bronze, paths.gold, day(1), day(4))
    assert read_city_counts(spark, paths) == {"Oru": 1}


def test_catch_up_matches_sequential_brute_force_runs(spark, data_dir):
    bronze = read_table(data_dir, "brewery_bronze")
    silver = read_table(data_dir, "brewery_silver")
    expected = []
    for batch_ts, snapshot in brute_force.split_snapshots(
        read_table(data_dir, "brewery_feed")
    ):
        merge_counts = brute_force.merge(bronze, snapshot, batch_ts)
        upsert_counts = brute_force.refresh_silver(silver, bronze, batch_ts)[:2]
        invalid_count = sum(map(brute_force.is_invalid, silver))
        expected.append(
            (
                batch_ts,
                *merge_counts,
                *upsert_counts,
                len(silver),
                invalid_count,
                invalid_count == 0,
            )
        )
    assert (
        sorted(map(tuple, queries.daily_catch_up(spark, data_dir).collect()))
        == expected
    )


def test_catch_up_resumes_and_writes_gold_only_for_valid_runs(spark, paths):
    cities = ["Elby", None, "Oru"]
    feed_df = create_df(
        spark,
        [make_feed_record(n, n, "a", city=city) for n, city in enumerate(cities)],
        FEED_SCHEMA,
    )
    layer_paths = (paths.bronze, paths.silver, paths.gold)
    catch_up(feed_df.filter("record_no = 0"), *layer_paths)
    for table_path in (paths.silver, journal_table(spark, paths.bronze).path):
        with stop_before_commit(table_path):
            catch_up(feed_df, *layer_paths)
        assert read_city_counts(spark, paths) == {"Elby": 1}

    assert sorted(map(tuple, catch_up(feed_df, *layer_paths).collect())) == [
        (day(0), 0, 1, 1, 0, 1, 0, True),
        (day(1), 1, 1, 0, 1, 1, 1, False),
        (day(2), 1, 1, 0, 1, 1, 0, True),
    ]
    assert read_city_counts(spark, paths) == {"Oru": 1}


def test_bad_runs_can_be_rolled_back_and_reprocessed(spark, paths):
    def make_feed(second_city: str):
        records = [
            make_feed_record(0, 0, "a"),
            make_feed_record(1, 1, "a", city=second_city),
        ]
        return create_df(spark, records, FEED_SCHEMA)

    layer_paths = (paths.bronze, paths.silver, paths.gold)
    catch_up(make_feed("Wrong"), *layer_paths)
    maintenance.roll_back(spark, paths.bronze, day(0))
    rebuild_silver(spark, paths.bronze, paths.silver, day(0))
    assert silver_table(spark, paths.silver).read().first().city == "Elby"

    assert catch_up(make_feed("Oru"), *layer_paths).count() == 2
    assert read_city_counts(spark, paths) == {"Oru": 1}


def test_incremental_refresh_is_rejected_after_country_refresh(spark, paths):
    write_bronze(spark, paths, [version("a", 0, 2), version("a", 2, city="Oru")])
    gold.rebuild_as_of(spark, paths.bronze, paths.gold, day(1))
    gold.refresh_country(spark, paths.bronze, paths.gold, "Ost")
    with pytest.raises(JobError):
        gold.refresh_incrementally(spark, paths.bronze, paths.gold, day(1), day(3))
    assert read_city_counts(spark, paths) == {"Oru": 1}


def test_merge_fails_on_concurrent_write(spark, paths, monkeypatch):
    write_bronze(spark, paths, [version("a", 0)])
    original_merge = history.snapshot_change
    concurrent_rows = [version("a", 0, 1), version("a", 1, city="Oru")]

    def merge_with_concurrent_write(*args):
        write_bronze(spark, paths, concurrent_rows)
        return original_merge(*args)

    monkeypatch.setattr(history, "snapshot_change", merge_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        load_snapshot(
            create_df(spark, [make_feed_record(1, 2, "b")], FEED_SCHEMA),
            paths.bronze,
            day(2),
        )
    assert_same_rows(bronze_table(spark, paths.bronze).read(), concurrent_rows)
