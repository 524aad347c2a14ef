import pytest

from tests import brute_force
from tests.messy import MessyDataGenerator
from tests.support import (
    assert_same_rows,
    day,
    make_feed_record,
    create_df,
    collect_rows,
    version,
)
from tierhouse.listings import (
    BRONZE_SCHEMA,
    FEED_SCHEMA,
    HISTORY_SPEC,
    SILVER_SCHEMA,
    clean_records,
)
from tierhouse.operators import history
from tierhouse.operators.history import ACTION, START, HistorySpec
from tierhouse.operators.upsert import upsert

BATCH_MERGE_ARGS = (HISTORY_SPEC, "batch_ts", ["record_no"])


def merge_and_collect(spark, open_rows, records, **options) -> list[dict]:
    open_df = create_df(spark, open_rows, BRONZE_SCHEMA)
    records = create_df(spark, records, FEED_SCHEMA)
    merged_df = history.merge_snapshot(
        open_df, records, HISTORY_SPEC, ["record_no"], day(9), **options
    )
    return collect_rows(merged_df.drop(ACTION))


def test_change_detection_rules(spark):
    cases = {
        ("city", None, ""): False,
        ("latitude", None, "0"): False,
        ("latitude", None, ""): True,
        ("latitude", "1.0", "1.00"): True,
        ("city", None, "0"): True,
        ("name", "a", "a "): True,
        ("street", "a", "A"): True,
    }
    open_rows = [version(str(case), 0, **{case[0]: case[1]}) for case in cases]
    records = [
        make_feed_record(1, 9, str(case), **{case[0]: case[2]}) for case in cases
    ]
    closed_ids = {
        row["id"]
        for row in merge_and_collect(spark, open_rows, records)
        if row["end_timestamp"]
    }
    assert closed_ids == {str(case) for case, is_change in cases.items() if is_change}


def test_merge_keeps_matching_open_row_and_closes_conflicting_rows(spark):
    open_rows = [version("a", 0), version("a", 1, name="Other")]
    expected = [version("a", 0), version("a", 1, 9, name="Other")]
    assert_same_rows(
        merge_and_collect(spark, open_rows, [make_feed_record(1, 9, "a")]), expected
    )


@pytest.mark.parametrize("close_absent", [False, True])
@pytest.mark.parametrize("seed", range(3))
def test_merge_matches_brute_force_and_is_idempotent(spark, seed, close_absent):
    generator = MessyDataGenerator(seed)
    expected = [row for row in generator.bronze() if not row["end_timestamp"]]
    records = generator.feed(80)
    actual = merge_and_collect(spark, expected, records, close_absent=close_absent)
    brute_force.merge(expected, records, day(9), close_absent)
    assert_same_rows(actual, expected)

    open_rows = [row for row in actual if not row["end_timestamp"]]
    records_with_id = [record for record in records if record["id"] is not None]
    assert_same_rows(merge_and_collect(spark, open_rows, records_with_id), open_rows)


@pytest.mark.parametrize("seed", range(3))
def test_merge_backlog_matches_sequential_snapshot_merges(spark, seed):
    generator = MessyDataGenerator(seed)
    expected = [row for row in generator.bronze() if not row["end_timestamp"]]
    feed = generator.feed()
    open_df = create_df(spark, expected, BRONZE_SCHEMA)
    feed_df = create_df(spark, feed, FEED_SCHEMA)
    for batch_ts, snapshot in brute_force.split_snapshots(feed):
        brute_force.merge(expected, snapshot, batch_ts)
    assert_same_rows(
        history.merge_backlog(open_df, feed_df, *BATCH_MERGE_ARGS).drop(ACTION),
        expected,
    )


@pytest.mark.parametrize("late_from", [0, 2, 4, 99])
def test_restate_matches_full_rebuild(spark, late_from):
    feed = MessyDataGenerator(5).feed()
    late_records = [
        record for record in feed[:60] if record["batch_ts"] >= day(late_from)
    ]
    existing_df = create_df(spark, feed[60:], FEED_SCHEMA)
    late_df = create_df(spark, late_records, FEED_SCHEMA)
    history_df = history.build_history(existing_df, *BATCH_MERGE_ARGS)
    restated_df = history.restate(
        history_df, existing_df, late_df, day(late_from), *BATCH_MERGE_ARGS
    )
    assert_same_rows(
        restated_df,
        history.build_history(existing_df.union(late_df), *BATCH_MERGE_ARGS),
    )


def test_validity_interval_is_start_inclusive_and_end_exclusive(spark):
    history_df = create_df(
        spark, [version("a", 0, 1), version("a", 1, 2), version("a", 2)], BRONZE_SCHEMA
    )
    assert_same_rows(history.as_of(history_df, day(1)), [version("a", 1, 2)])
    restored_df = history.restore(history_df, day(1))
    assert_same_rows(restored_df, [version("a", 0, 1), version("a", 1)])
    assert_same_rows(history.restore(restored_df, day(1)), restored_df)


def test_build_history_supports_custom_schema(spark):
    spec = HistorySpec("sku", ("price",), null_as={"price": "0"})
    prices = [
        {"sku": 7, "price": price, "at": day(n)}
        for n, price in enumerate([0, None, 5, 5, 0])
    ]
    prices_df = create_df(spark, prices, "sku long, price int, at timestamp_ntz")
    versions = (
        history.build_history(prices_df, spec, "at", ["price"]).orderBy(START).collect()
    )
    assert list(map(tuple, versions)) == [
        (7, 0, day(0), day(2)),
        (7, 5, day(2), day(4)),
        (7, 0, day(4), None),
    ]


@pytest.mark.parametrize("seed", range(4))
def test_upsert_matches_brute_force(spark, seed):
    generator = MessyDataGenerator(seed)
    silver = generator.silver()
    bronze = generator.bronze()
    source_df = clean_records(
        create_df(spark, bronze, BRONZE_SCHEMA).filter(history.is_open()), START
    )
    result = upsert(
        create_df(spark, silver, SILVER_SCHEMA), source_df, "id", START, day(9)
    )
    inserted, updated, conflicting_ids = brute_force.refresh_silver(
        silver, bronze, day(9)
    )

    rows = collect_rows(result.rows)
    actions = [row.pop(ACTION) for row in rows]
    assert_same_rows(rows, silver)
    assert (actions.count("insert"), actions.count("update")) == (inserted, updated)
    assert sorted(row.id for row in result.conflicts.collect()) == sorted(
        conflicting_ids
    )
