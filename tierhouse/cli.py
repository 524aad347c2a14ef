"""CLI with one subcommand per job, for use by a scheduler. Aborted jobs exit with status 1."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from tierhouse.catalog import discover_queries
from tierhouse.errors import JobError
from tierhouse.listings import FEED_SCHEMA
from tierhouse.monitoring.dashboard import HISTORY_DAYS, publish_panels
from tierhouse.plans.bronze import load_backlog, run_bronze
from tierhouse.plans.catch_up import catch_up
from tierhouse.plans.cleanup import clean_up
from tierhouse.plans.daily import OnInvalid, run_daily
from tierhouse.plans.gold import refresh_country, run_gold
from tierhouse.plans.lake import LAYERS, LakePaths, landing_table
from tierhouse.plans.maintenance import compact, roll_back, roll_back_layers
from tierhouse.plans.release import release_quarantine
from tierhouse.plans.replay import replay_late_snapshots
from tierhouse.plans.silver import rebuild_silver, run_silver
from tierhouse.plans.validation import run_validation, split_silver
from tierhouse.plans.views import register_layer_views
from tierhouse.runtime import build_session
from tierhouse.sources.api import HttpApi, PageSource, RecordedApi
from tierhouse.sources.archive import ArchivingApi
from tierhouse.sources.feed import stream_json
from tierhouse.sources.run_log import SchedulerDatabase
from tierhouse.streaming.layers import maintain_gold, maintain_history, maintain_silver
from tierhouse.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)

_STREAMING_JOBS = {
    "bronze": maintain_history,
    "silver": maintain_silver,
    "gold": maintain_gold,
}
_TABLE_FACTORIES = {"landing": landing_table, **LAYERS}
_BRONZE_FLAGS = {
    "close_absent": "end the listings that the API no longer sends",
    "refuse_repeats": "fail if an id comes twice",
    "needs_all": "fail if any fetch is incomplete",
    "track_new_fields": "keep and compare undeclared keys, from now on",
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tierhouse").setLevel(logging.INFO)
    try:
        options.run(build_session(f"tierhouse {options.command}"), options)
    except JobError as error:
        logger.error("%s", error)
        return 1
    return 0


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run bronze, silver, validation and gold. Rerun the command to restart an interrupted run."""
    paths = LakePaths(
        options.landing,
        options.bronze,
        options.silver,
        options.gold,
        options.quarantine,
    )
    if options.publish:
        LAYERS["gold"](spark, options.gold).publish_at(options.publish)
    policy = OnInvalid(options.on_invalid)
    report = run_daily(
        spark,
        _build_source(options),
        paths,
        options.run_time,
        policy,
        **_get_bronze_flags(options),
    )
    report.to_frame(spark).show()
    report.raise_on_failure()


def _bronze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest API records into the landing table and merge them into the bronze history."""
    paths = (options.landing, options.bronze)
    run_bronze(
        spark,
        _build_source(options),
        *paths,
        options.run_time,
        **_get_bronze_flags(options),
    )


def _silver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the current, cleaned listings from the open bronze rows."""
    job = rebuild_silver if options.rebuild else run_silver
    job(spark, options.bronze, options.silver, options.run_time)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fail if any silver row is missing a critical field."""
    run_validation(spark, options.silver).show()


def _gold(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute and overwrite the gold counts by location and type."""
    run_gold(spark, options.silver, options.gold, published_path=options.publish)


def _split(spark: SparkSession, options: argparse.Namespace) -> None:
    """Split silver into a table of valid rows and a quarantine table."""
    split_silver(spark, options.silver, options.valid, options.quarantine)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair quarantined rows from their history, move them to the valid table and refresh gold."""
    release_quarantine(
        spark, options.bronze, options.valid, options.quarantine, options.gold
    )


def _recount(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute one country's gold counts from bronze, leaving other countries unchanged."""
    refresh_country(spark, options.bronze, options.gold, options.country)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a layer from a stream of JSON feed files."""
    runner = StreamRunner(options.checkpoint, options.interval)
    stream_df = stream_json(spark, options.feed)
    _STREAMING_JOBS[options.layer](stream_df, options.table, runner).awaitTermination()


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the monitoring panels from the scheduler database."""
    database = SchedulerDatabase(**json.loads(Path(options.connection).read_text()))
    runs = database.runs(spark)
    catalog = database.catalog(spark)
    publish_panels(runs, catalog, options.output, options.run_time, options.days)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge all pending snapshots of a Parquet feed into bronze in a single pass."""
    load_backlog(_read_feed(spark, options), options.bronze, options.refuse_repeats)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full daily pipeline for each pending snapshot of a Parquet feed."""
    layer_paths = (options.bronze, options.silver, options.gold)
    run_log = catch_up(_read_feed(spark, options), *layer_paths, options.refuse_repeats)
    run_log.orderBy("batch_ts", ascending=False).show()


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll back bronze to a point in time, along with silver and gold if specified."""
    if bool(options.silver) != bool(options.gold):
        raise JobError("Give both --silver and --gold, or neither")
    if options.silver:
        roll_back_layers(
            spark, options.bronze, options.silver, options.gold, options.to
        )
    else:
        roll_back(spark, options.bronze, options.to)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replay late-arriving snapshots of a Parquet feed as if they had arrived in order."""
    paths = LakePaths(options.landing, options.bronze, options.silver, options.gold)
    replay_late_snapshots(_read_feed(spark, options), paths)


def _cleanup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the given layers and list expired writes."""
    table_paths = {
        name: path for name in _TABLE_FACTORIES if (path := getattr(options, name))
    }
    retention = (
        None if options.older_than is None else timedelta(days=options.older_than)
    )
    clean_up(
        spark,
        {
            name: _TABLE_FACTORIES[name](spark, path)
            for name, path in table_paths.items()
        },
        retention,
    ).show()


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the history compacted into contiguous periods with identical cleaned values."""
    compact(spark, options.bronze, options.output)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a layer from existing Parquet files without copying them."""
    LAYERS[options.layer](spark, options.table).adopt(options.files)


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview a layer's committed rows and list its unused directories."""
    table = LAYERS[options.layer](spark, options.table)
    table.read().show()
    print("Unused folders:", *table.unused_folders(), sep="\n")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data directory and preview the result or write it as Parquet."""
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL on the given layers and preview the result or write it as plain Parquet."""
    register_layer_views(spark, **{layer: getattr(options, layer) for layer in LAYERS})
    _write_or_show(spark.sql(options.statement), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_source(options: argparse.Namespace) -> PageSource:
    slices = [dict(parse_qsl(query)) for query in options.slice or [""]]
    http_api = HttpApi(options.url, slices, options.readers)
    source = RecordedApi(options.recorded) if options.recorded else http_api
    return (
        ArchivingApi(source, options.archive, options.run_time)
        if options.archive
        else source
    )


def _get_bronze_flags(options: argparse.Namespace) -> dict[str, bool]:
    return {name: getattr(options, name) for name in _BRONZE_FLAGS}


def _read_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(options.feed)


def _parse_utc_time(text: str) -> datetime:
    timestamp = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return subparser

    daily_parser = add_command("daily", _daily, "landing", "bronze", "silver", "gold")
    bronze_parser = add_command("bronze", _bronze, "landing", "bronze")
    silver_parser = add_command("silver", _silver, "bronze", "silver")
    add_command("validate", _validate, "silver")
    gold_parser = add_command("gold", _gold, "silver", "gold")
    add_command("split", _split, "silver", "valid", "quarantine")
    add_command("release", _release, "bronze", "valid", "quarantine", "gold")
    add_command("recount", _recount, "bronze", "gold").add_argument(
        "--country", required=True
    )
    stream_parser = add_command("stream", _stream, "feed", "table", "checkpoint")
    dashboard_parser = add_command("dashboard", _dashboard, "connection", "output")
    backfill_parser = add_command("backfill", _backfill, "feed", "bronze")
    catch_up_parser = add_command(
        "catch-up", _catch_up, "feed", "bronze", "silver", "gold"
    )
    add_command("replay", _replay, "feed", "landing", "bronze", "silver", "gold")
    rollback_parser = add_command("rollback", _rollback, "bronze")
    cleanup_parser = add_command("cleanup", _cleanup)
    add_command("compact", _compact, "bronze", "output")
    add_command("adopt", _adopt, "table", "files").add_argument("layer", choices=LAYERS)
    add_command("show", _show, "table").add_argument("layer", choices=LAYERS)
    query_parser = add_command("query", _query, "data")
    sql_parser = add_command("sql", _sql)

    for subparser in (daily_parser, bronze_parser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--url", help="address of the paged API")
        source_group.add_argument(
            "--recorded", metavar="PATH", help="a request log to replay instead"
        )
        subparser.add_argument(
            "--slice", action="append", help="query string of one fetch"
        )
        subparser.add_argument(
            "--readers", type=int, default=HttpApi.readers, help="per fetch"
        )
        subparser.add_argument(
            "--archive", metavar="PATH", help="keep every answer as it came"
        )
        for name, help_text in _BRONZE_FLAGS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}", action="store_true", help=help_text
            )
    for subparser in (backfill_parser, catch_up_parser):
        subparser.add_argument(
            "--refuse-repeats", action="store_true", help="fail on a repeated id"
        )
    for subparser in (daily_parser, gold_parser):
        subparser.add_argument(
            "--publish", metavar="PATH", help="keep gold there as plain Parquet"
        )
    for subparser in (daily_parser, bronze_parser, silver_parser, dashboard_parser):
        subparser.add_argument(
            "--run-time", type=_parse_utc_time, default="now", help="ISO time, in UTC"
        )
    daily_parser.add_argument("--quarantine", metavar="PATH")
    daily_parser.add_argument(
        "--on-invalid", choices=[policy.value for policy in OnInvalid], default="stop"
    )
    rollback_parser.add_argument("--to", type=_parse_utc_time, required=True)
    cleanup_parser.add_argument(
        "--older-than", type=float, metavar="DAYS", help="list expired writes"
    )
    for subparser, layers in (
        (rollback_parser, ("silver", "gold")),
        (cleanup_parser, _TABLE_FACTORIES),
    ):
        for layer in layers:
            subparser.add_argument(f"--{layer}", metavar="PATH")
    silver_parser.add_argument(
        "--rebuild", action="store_true", help="start again from bronze alone"
    )
    stream_parser.add_argument("layer", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; else stop when no file is left"
    )
    dashboard_parser.add_argument(
        "--days", type=int, default=HISTORY_DAYS, help="of the history panel"
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    sql_parser.add_argument("statement")
    for layer in LAYERS:
        sql_parser.add_argument(
            f"--{layer}", metavar="PATH", help=f"the table to offer as '{layer}'"
        )
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--output", metavar="PATH", help="a folder that does not exist yet"
        )
    return parser
