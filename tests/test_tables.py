import re
from datetime import datetime, timedelta, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error
from pyspark.sql.types import LongType, StringType, StructType

from tests.support import (
    assert_same_rows,
    day,
    get_final_plan,
    create_df,
    settings,
    version,
    write_parquet,
)
from tierhouse.errors import (
    ConcurrentWriteError,
    EmptyDataError,
    JobError,
    MissingTableError,
)
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import BRONZE_SCHEMA
from tierhouse.operators.changes import Change
from tierhouse.sources import tables
from tierhouse.sources.commits import Progress
from tierhouse.sources.tables import HistoryTable, Table

SCHEMA = StructType().add("country", StringType()).add("n", LongType())
COUNTRIES = [
    None,
    "",
    "  ",
    "01",
    "Ost",
    " Ost",
    "OST",
    "A/B",
    "O'x=%",
    "a*b+c",
    "..",
    "~null",
    "__HIVE_DEFAULT_PARTITION__",
    "Ost\t",
    "Ю",
    "é" * 500,
]
ROWS = [{"country": country, "n": n} for n, country in enumerate(COUNTRIES)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), SCHEMA, partition_by="country")


@pytest.fixture(params=["written", "adopted"])
def filled(request, spark, table, tmp_path) -> Table:
    if request.param == "written":
        table.overwrite(create_df(spark, ROWS, SCHEMA))
    else:
        table.adopt(write_parquet(tmp_path / "given.parquet", ROWS, SCHEMA))
    return table


def test_table_does_not_exist_before_first_commit(table):
    assert not table.exists()
    assert table.read_or_empty().count() == 0
    with pytest.raises(MissingTableError):
        table.read()


def test_partition_values_round_trip(filled):
    assert_same_rows(filled.read(), ROWS)
    for row in ROWS[:6]:
        assert_same_rows(filled.read_partition(row["country"]), [row])


def test_partition_column_filters_prune_partitions(spark, table):
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    expected = {
        "country = 'Ost'": ["Ost"],
        "country IS NULL": [None],
        "country IN ('', '01')": ["", "01"],
        "trim(country) = 'Ost'": ["Ost", " Ost"],
        "length(country) = 500": ["é" * 500],
    }
    for condition, countries in expected.items():
        filtered_df = table.read().filter(condition)
        assert_same_rows(
            filtered_df, [row for row in ROWS if row["country"] in countries]
        )
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            plan = get_final_plan(table.read().filter(condition))
        assert re.search(r"DataFilters: \[\].*PartitionFilters: \[.*country_key", plan)


def test_overwrite_can_read_from_same_table(filled):
    original_df = filled.read()
    commit = filled.overwrite(
        original_df.withColumn("n", -col("n")), counts={"low": col("n") < -9}
    )
    assert commit.counts == {
        "rows": len(ROWS),
        "low": sum(row["n"] > 9 for row in ROWS),
    }
    assert_same_rows(filled.read(), [{**row, "n": -row["n"]} for row in ROWS])
    assert_same_rows(original_df, ROWS)


def test_append_with_progress_is_idempotent_per_writer(spark, filled):
    append_df = create_df(spark, ROWS[:1], SCHEMA)
    for progress in (
        Progress("a", 1),
        Progress("a", 1),
        Progress("a", 0),
        Progress("b", 0),
    ):
        filled.append(append_df, progress=progress)
    assert_same_rows(filled.read(), ROWS + 2 * ROWS[:1])


@pytest.mark.parametrize("value", ["Ost", None, "New"])
def test_replace_partition_only_replaces_exact_match(spark, filled, value):
    new_rows = [{"country": value, "n": 100}]
    filled.replace_partition(
        create_df(spark, [*new_rows, {"country": "01", "n": -1}], SCHEMA), value
    )
    other_rows = [row for row in ROWS if row["country"] != value]
    assert_same_rows(filled.read(), other_rows + new_rows)
    filled.replace_partition(create_df(spark, [], SCHEMA), value)
    assert_same_rows(filled.read(), other_rows)


def test_replace_partition_does_not_rewrite_other_partitions(spark, table):
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    files_before = set(table.read().inputFiles())
    table.replace_partition(create_df(spark, ROWS, SCHEMA), "Ost")
    changed_files = files_before ^ set(table.read().inputFiles())
    assert len(changed_files) == 2
    assert all("=Ost/" in path for path in changed_files)


@pytest.mark.parametrize("condition", ["country = 'Ost'", "true", "false"])
def test_rewrite_only_transforms_affected_partitions(spark, table, condition):
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    table.rewrite(
        lambda df: df.filter(condition), lambda df: df.withColumn("n", lit(-1))
    )
    affected_countries = {"true": COUNTRIES, "false": []}.get(condition, ["Ost"])
    expected = [
        {**row, "n": -1} if row["country"] in affected_countries else row
        for row in ROWS
    ]
    assert_same_rows(table.read(), expected)


def test_failed_and_rejected_writes_are_not_committed(spark, filled):
    failing_df = filled.read().withColumn("n", raise_error("disk full").cast("long"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        filled.overwrite(failing_df)
    with pytest.raises(EmptyDataError):
        filled.overwrite(filled.read().filter("n < 0"), allow_empty=False)
    assert_same_rows(filled.read(), ROWS)
    assert filled.unused_folders()


def test_empty_table_preserves_schema(spark, table):
    table.overwrite(create_df(spark, [], SCHEMA))
    assert table.read().schema == SCHEMA
    assert table.read_partition("Ost").count() == 0


def test_concurrent_write_is_rejected(spark, filled, monkeypatch):
    stale_commit = filled.latest()
    filled.overwrite(create_df(spark, ROWS[:1], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(filled, "latest", lambda: stale_commit)
        filled.overwrite(create_df(spark, ROWS[:2], SCHEMA))
    assert_same_rows(filled.read(), ROWS[:1])


def test_adopt_fails_if_table_exists(filled):
    with pytest.raises(JobError):
        filled.adopt("elsewhere")


def test_json_table_preserves_microsecond_precision(spark, tmp_path):
    rows = [version("a\n \x00", 0.123456789, name="")]
    table = Table(spark, str(tmp_path), BRONZE_SCHEMA, file_format="json")
    table.overwrite(create_df(spark, rows, BRONZE_SCHEMA))
    assert_same_rows(table.read(), rows)


def test_merge_only_rewrites_affected_files(spark, table):
    for n in range(3):
        table.append(
            create_df(
                spark, [{"country": "Ost", "n": n}, {"country": "Ost", "n": 9}], SCHEMA
            )
        )
    files_before = set(table.read().inputFiles())
    change = Change(
        create_df(spark, [{"country": "New", "n": 7}], SCHEMA),
        lambda df: df.replace(1, -1, "n"),
        lambda df: df.filter("n = 1"),
    )
    commit = table.merge(change)
    assert (commit.counts["rows"], commit.size) == (3, 7)
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert sorted(row.n for row in table.read().collect()) == [-1, 0, 2, 7, 9, 9, 9]


def test_append_auto_compacts_small_files(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "VERSIONS_PER_FOLD", 4)
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    unaffected_files = {
        path for path in table.read().inputFiles() if "=~long" not in path
    }
    for batch_id in range(3):
        table.append(
            create_df(spark, ROWS[-1:], SCHEMA), progress=Progress("stream", batch_id)
        )
    assert (table.latest().version, table.latest().progress) == (5, {"stream": 2})
    assert len(set(table.read().inputFiles()) - unaffected_files) == 1
    assert table.latest().size == len(ROWS) + 3
    assert_same_rows(table.read(), ROWS + 3 * ROWS[-1:])


def test_retention_starts_when_write_is_superseded(spark, table):
    [first_folder] = table.overwrite(create_df(spark, ROWS, SCHEMA)).folders
    cutoff = datetime.now(timezone.utc).replace(tzinfo=None)
    table.overwrite(create_df(spark, ROWS, SCHEMA))
    assert table.unused_folders(since=cutoff) == []
    assert table.unused_folders(cutoff + timedelta(hours=1)) == [
        f"{table.path}/{first_folder}"
    ]


def make_scd2_change(spark, run_day: int) -> Change:
    """Build a change that closes all open versions and opens one for listing "a" on ``run_day``."""
    return Change(
        create_df(spark, [version("a", run_day)], BRONZE_SCHEMA),
        lambda df: df.withColumn("end_timestamp", timestamp_ntz_lit(day(run_day))),
        lambda df: df,
    )


def test_closed_versions_are_written_once(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path / "history"), BRONZE_SCHEMA, "country")
    table.adopt(
        write_parquet(
            tmp_path / "given", [version("a", 0, 1), version("a", 1)], BRONZE_SCHEMA
        )
    )
    closed_files = set()
    for run_day in (2, 3):
        assert [row.start_timestamp for row in table.read_open().collect()] == [
            day(run_day - 1)
        ]
        table.merge(make_scd2_change(spark, run_day))
        assert closed_files < (
            closed_files := {
                path for path in table.read().inputFiles() if "=closed" in path
            }
        )
    assert_same_rows(
        table.read(), [*(version("a", n, n + 1) for n in range(3)), version("a", 3)]
    )


def test_revise_does_not_rewrite_versions_closed_before_cutoff(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), BRONZE_SCHEMA, "country")
    old = version("a", 0, 1)
    recent = version("a", 1, 5)
    current = version("a", 5)
    table.overwrite(create_df(spark, [old, version("a", 1)], BRONZE_SCHEMA))
    old_closed_files = {path for path in table.read().inputFiles() if "=closed" in path}
    table.merge(make_scd2_change(spark, 5))
    assert_same_rows(table.read_changed(day(5)), [recent, current])

    table.revise(day(5), lambda df: df, lambda df: df.withColumn("name", lit("New")))
    assert old_closed_files < set(table.read().inputFiles())
    assert_same_rows(
        table.read(), [old, {**recent, "name": "New"}, {**current, "name": "New"}]
    )
