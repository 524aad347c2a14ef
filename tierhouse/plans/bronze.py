"""Bronze jobs: maintain the full SCD Type 2 history of every listing.

Each job commits its closes and inserts atomically and records its run, so reruns are idempotent.
An unapplied run that is older than an applied one is rejected; see ``tierhouse.plans.replay``.
Each commit records the ``closed`` and ``inserted`` row counts.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tierhouse.errors import IncompleteFetchError
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import (
    BATCH_TS,
    BRONZE_SCHEMA,
    HISTORY_SPEC,
    KEY,
    NEW_FIELDS,
    NEW_FIELDS_COLUMN,
    READ_ORDER,
    RECORD_NO,
    REQUIRED_COLUMNS,
)
from tierhouse.operators import history
from tierhouse.operators.changes import Change
from tierhouse.operators.history import ACTION, CLOSE, INSERT
from tierhouse.operators.quality import require_rows, require_unique, filter_valid_rows
from tierhouse.plans.lake import FULL_SCOPE, Scope, bronze_table, landing_table
from tierhouse.plans.landing import fetch_report_table, run_landing
from tierhouse.plans.validation import quarantine_invalid_rows
from tierhouse.sources.api import PageSource
from tierhouse.sources.commits import API, FEED, Commit, Run
from tierhouse.sources.feed import list_snapshots
from tierhouse.sources.tables import HistoryTable, Table, extend_schema

_READ_ORDER_BY_SOURCE = {FEED: (RECORD_NO,), API: READ_ORDER}


def run_bronze(
    spark: SparkSession,
    source: PageSource,
    landing_path: str,
    bronze_path: str,
    run_time: datetime,
    close_absent: bool = False,
    refuse_repeats: bool = False,
    needs_all: bool = False,
    track_new_fields: bool = False,
    rejects_path: str | None = None,
) -> Commit:
    """Download API records to the landing table, then load them into bronze.

    Fails without modifying landing or bronze if no fetch completes or, with ``needs_all``, if any
    fetch is incomplete. ``close_absent`` implies ``needs_all``, since listings from an incomplete
    fetch would be mistaken for deletes. ``track_new_fields`` evolves the schema to store undeclared
    API fields, for this and all later runs. With ``rejects_path``, records missing a required field
    are quarantined there instead of loaded. See ``load_snapshot`` for the other options.
    """
    bronze = bronze_table(spark, bronze_path)
    base_commit = bronze.latest()
    if not bronze.is_due(Run(run_time, API), base_commit):
        return base_commit
    needs_all = needs_all or close_absent
    include_new_fields = track_new_fields or bool(base_commit.added_columns)
    if not run_landing(
        spark,
        source,
        landing_path,
        run_time,
        needs_all,
        include_new_fields,
        base_commit.version,
    ):
        quantifier = "Not every" if needs_all else "No"
        report = fetch_report_table(spark, landing_path)
        raise IncompleteFetchError(
            f"{quantifier} fetch reached its last page; see {report.path}"
        )

    landing = landing_table(spark, landing_path)
    if rejects_path:
        quarantine_invalid_rows(landing.read(), rejects_path)
    settings = {
        "landing": landing.latest().version,
        "close_absent": close_absent,
        "valid_only": bool(rejects_path),
    }
    run = Run(run_time, API, settings)
    return apply_run(read_landed_records(landing, run), bronze, run, refuse_repeats)


def read_landed_records(landing: Table, run: Run) -> DataFrame:
    """Read an API run's input from its pinned landing version, ignoring later downloads."""
    records = landing.read(landing.commit(run.settings["landing"]))
    if run.settings["valid_only"]:
        records = filter_valid_rows(records, REQUIRED_COLUMNS)
        require_rows(records, f"the valid part of {landing.path}")
    return records


def load_snapshot(
    records: DataFrame,
    bronze_path: str,
    run_time: datetime,
    close_absent: bool = False,
    refuse_repeats: bool = False,
) -> Commit:
    """Merge a feed snapshot into bronze, or insert all its records if the table does not exist.

    The merge deduplicates by id, keeping the last record read; ``refuse_repeats`` rejects a
    snapshot with duplicate ids instead. ``close_absent`` also closes listings missing from the
    snapshot, and therefore rejects an empty snapshot.
    """
    run = Run(run_time, FEED, {"close_absent": close_absent})
    return apply_run(
        records, bronze_table(records.sparkSession, bronze_path), run, refuse_repeats
    )


def apply_run(
    records: DataFrame,
    bronze: HistoryTable,
    run: Run,
    refuse_repeats: bool = False,
    scope: Scope = FULL_SCOPE,
) -> Commit:
    """Merge a run's records into bronze using its settings, unless it was already applied."""
    base_commit = bronze.latest()
    close_absent = run.settings.get("close_absent", False)
    if not bronze.is_due(run, base_commit):
        return base_commit
    if close_absent:
        require_rows(records, "the snapshot, which would close every listing")
    if refuse_repeats:
        require_unique(records, [KEY], "the snapshot")
    spec = HISTORY_SPEC
    if NEW_FIELDS in records.columns:
        spec = replace(spec, tracked_map=NEW_FIELDS)
        base_commit = replace(base_commit, added_columns=NEW_FIELDS_COLUMN)
    if base_commit.holds_table:
        open_rows = scope.narrow(bronze.read_open(base_commit.outside(scope.settled)))
        order_by = _READ_ORDER_BY_SOURCE[run.source]
        change = history.snapshot_change(
            open_rows, records, spec, order_by, run.time, close_absent
        )
    else:
        change = Change(
            history.create_open_versions(records, spec, timestamp_ntz_lit(run.time))
        )
    return _commit(bronze, base_commit, change, [run], scope)


def load_backlog(
    feed: DataFrame, bronze_path: str, refuse_repeats: bool = False
) -> Commit:
    """Merge all pending feed snapshots into bronze in a single pass and commit.

    Equivalent to merging each snapshot in turn, but reads and writes bronze only once.
    """
    bronze = bronze_table(feed.sparkSession, bronze_path)
    base_commit = bronze.latest()
    feed_runs = (Run(snapshot.run_time) for snapshot in list_snapshots(feed))
    if not (
        pending_runs := [run for run in feed_runs if bronze.is_due(run, base_commit)]
    ):
        return base_commit
    records = feed.filter(col(BATCH_TS) >= timestamp_ntz_lit(pending_runs[0].time))
    if refuse_repeats:
        require_unique(records, [BATCH_TS, KEY], "the snapshots")
    open_rows = (
        bronze.read_open(base_commit) if base_commit.version else bronze.read_or_empty()
    )
    change = history.backlog_change(
        open_rows, records, HISTORY_SPEC, BATCH_TS, [RECORD_NO]
    )
    return _commit(bronze, base_commit, change, pending_runs)


def change_set_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rows that a merge closes and inserts, labelled by ``action``."""
    return Table(spark, path, extend_schema(BRONZE_SCHEMA, f"{ACTION} string"))


def publish_change_set(
    records: DataFrame, bronze_path: str, change_set_path: str, run_time: datetime
) -> Commit:
    """Write the rows that merging a snapshot would close and insert, without modifying bronze."""
    spark = records.sparkSession
    open_rows = bronze_table(spark, bronze_path).read_open()
    merged = history.merge_snapshot(
        open_rows, records, HISTORY_SPEC, [RECORD_NO], run_time
    )
    return change_set_table(spark, change_set_path).overwrite(
        merged.filter(isnotnull(ACTION))
    )


def _commit(
    bronze: HistoryTable,
    base_commit: Commit,
    change: Change,
    runs: list[Run],
    scope: Scope = FULL_SCOPE,
) -> Commit:
    counts = {"closed": col(ACTION) == CLOSE, "inserted": col(ACTION) == INSERT}
    options = {
        "settled": scope.settled,
        "based_on": base_commit,
        "runs": runs,
        "counts": counts,
    }
    return bronze.merge(change, base_commit.added_columns, **options)
