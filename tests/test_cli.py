import pytest

from tests.support import (
    day,
    make_feed_record,
    create_df,
    make_listing,
    request,
    version,
    write_parquet,
)
from tierhouse.cli import main
from tierhouse.listings import BRONZE_SCHEMA, FEED_SCHEMA
from tierhouse.plans.lake import bronze_table, gold_table
from tierhouse.plans.maintenance import compacted_table
from tierhouse.sources.api import REQUEST_LOG_SCHEMA
from tierhouse.sources.feed import write_landing_json


@pytest.fixture
def call(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to ``--name=<tmp_path>/name``."""

    def run_command(command: str) -> int:
        args = (
            f"--{arg[1:]}={tmp_path / arg[1:]}" if arg[0] == "@" else arg
            for arg in command.split()
        )
        return main(list(args))

    return run_command


def write_api_recording(tmp_path, *records: dict) -> None:
    log = [request(1, 1, list(records)), request(1, 2, [])]
    write_parquet(tmp_path / "recorded", log, REQUEST_LOG_SCHEMA)


def test_steps_run_individually_and_as_daily_pipeline(spark, call, tmp_path):
    assert call("silver @bronze @silver") == 1
    write_api_recording(tmp_path, make_listing("a"))
    assert (
        call("bronze @recorded @landing @bronze --run-time 2025-05-01T02:00+02:00") == 0
    )
    assert call("silver @bronze @silver --run-time 2025-05-01") == 0
    assert call("validate @silver") == call("gold @silver @gold") == 0
    assert bronze_table(
        spark, str(tmp_path / "bronze")
    ).read().first().start_timestamp == day(0)

    write_api_recording(tmp_path, make_listing("b"), make_listing(None))
    daily = "daily @recorded @landing @bronze @silver @gold --run-time 2025-05-02"
    assert call(daily) == call("validate @silver") == 1
    assert call(f"{daily} --on-invalid quarantine @quarantine") == 0
    assert gold_table(spark, str(tmp_path / "gold")).read().first()["count"] == 2


def test_history_commands(spark, call, tmp_path, capsys):
    write_parquet(tmp_path / "files", [version("a", 0)], BRONZE_SCHEMA)
    write_parquet(
        tmp_path / "feed", [make_feed_record(1, 1, "a", city="Oru")], FEED_SCHEMA
    )
    for command in (
        f"adopt bronze @files --table {tmp_path}/bronze",
        "backfill @feed @bronze",
        "rollback @bronze --to 2025-05-01",
        "catch-up @feed @bronze @silver @gold",
        "silver @bronze @silver --rebuild",
        "recount @bronze @gold --country Ost",
        "compact @bronze @output",
        f"show gold --table {tmp_path}/gold",
    ):
        assert call(command) == 0
    assert "Oru" in capsys.readouterr().out
    assert compacted_table(spark, str(tmp_path / "output")).read().count() == 2


def test_recovery_commands(spark, call, tmp_path):
    write_api_recording(tmp_path, make_listing("a", city=None), make_listing("b"))
    write_parquet(
        tmp_path / "feed", [make_feed_record(1, 0, "a", city="Oru")], FEED_SCHEMA
    )
    layers = "@bronze @silver @gold"
    daily = f"daily @recorded @landing {layers} @archive @publish --needs-all --run-time 2025-05-03"
    assert call(daily) == call(f"catch-up @feed {layers}") == 1
    for command in (
        f"replay @feed @landing {layers}",
        "split @silver @valid @quarantine",
        "release @bronze @valid @quarantine @gold",
    ):
        assert call(command) == 0
    assert spark.read.parquet(f"{tmp_path}/publish").count() == 2
    assert call(f"rollback {layers} --to 2025-05-02") == 0
    assert call(f"cleanup {layers} --older-than 7") == 0
    assert [
        row.city for row in spark.read.parquet(f"{tmp_path}/publish").collect()
    ] == ["Oru"]


def test_named_query_writes_output(spark, call, messy_dir, tmp_path):
    assert call(f"query job_catalog --data {messy_dir} @output") == 0
    assert spark.read.parquet(str(tmp_path / "output")).count() == 50


def test_streamed_layer_can_be_exported_with_sql(spark, call, tmp_path):
    records = [make_feed_record(1, 0, "a"), make_feed_record(2, 0, "b", city=" Elby")]
    write_landing_json(create_df(spark, records, FEED_SCHEMA), str(tmp_path / "feed"))
    assert call("stream gold @feed @table @checkpoint") == 0

    path_args = [f"--gold={tmp_path}/table", f"--output={tmp_path}/export"]
    assert main(["sql", "SELECT city, count FROM gold", *path_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/export").collect() == [("Elby", 2)]
