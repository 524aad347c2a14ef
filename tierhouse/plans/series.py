"""Prepare a series of runs so that each processes only the listings that change.

Snapshots are mostly identical, but their few changes touch nearly every file. Applied one by one,
each run would compare and rewrite the whole dataset. Instead, the snapshots are compared in one
pass, and listings changed by any run are moved into separate files.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, isnull, lit

from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import (
    BATCH_TS,
    FIELDS,
    HISTORY_SPEC,
    KEY,
    NEW_FIELDS,
    READ_ORDER,
    RECORD_NO,
)
from tierhouse.operators.history import START, drop_unchanged_records
from tierhouse.operators.keyed import KeyFilter
from tierhouse.operators.upsert import pending_keys
from tierhouse.plans.lake import FULL_SCOPE, Scope
from tierhouse.runtime import materialize, materialize_as_parquet
from tierhouse.sources.commits import API, Run
from tierhouse.sources.feed import Snapshot
from tierhouse.sources.tables import HistoryTable, Table

# The input records of a run: a feed snapshot or a landed API download.
Delivery = Snapshot | DataFrame
PreparedRun = tuple[Run, DataFrame, Scope]

_RUN_INDEX = "_turn"


def prepare_runs(
    run_inputs: Mapping[Run, Delivery], bronze: HistoryTable, silver: Table
) -> Iterator[PreparedRun]:
    """Yield each run in order, with records and a scope that give the same result as a full run.

    All snapshots must come from one feed. Apply each run to both tables before consuming the next.
    """
    runs, offset = sorted(run_inputs), 0
    while offset < len(runs):
        series = []
        if all(_is_incremental_run(table, runs[offset]) for table in (bronze, silver)):
            series += itertools.takewhile(
                lambda run: _supports_change_detection(run, run_inputs[run]),
                runs[offset:],
            )
        if len(series) > 1:
            yield from _prepare_scoped_runs(
                {run: run_inputs[run] for run in series}, bronze, silver
            )
        else:
            run_input = run_inputs[runs[offset]]
            yield runs[offset], (
                run_input.records if isinstance(run_input, Snapshot) else run_input
            ), FULL_SCOPE
        offset += max(len(series), 1)


def _is_incremental_run(table: Table, run: Run) -> bool:
    """Return whether the table exists and the run is later than every run applied to it."""
    latest_commit = table.latest()
    return latest_commit.holds_table and all(
        applied_run < run for applied_run in latest_commit.runs
    )


def _supports_change_detection(run: Run, run_input: Delivery) -> bool:
    """Return whether the run can change a listing only through new values in declared fields."""
    columns = (run_input.feed if isinstance(run_input, Snapshot) else run_input).columns
    return not run.settings.get("close_absent") and NEW_FIELDS not in columns


def _prepare_scoped_runs(
    run_inputs: Mapping[Run, Delivery], bronze: HistoryTable, silver: Table
) -> Iterator[PreparedRun]:
    open_df = bronze.read_open()
    records_df = _union_with_run_index(run_inputs)
    order_cols = [
        name for name in (RECORD_NO, *READ_ORDER) if name in records_df.columns
    ]
    changes_df = drop_unchanged_records(
        open_df, records_df, HISTORY_SPEC, _RUN_INDEX, order_cols
    )
    changes_df = materialize_as_parquet(changes_df.hint("rebalance", _RUN_INDEX))

    # The first run also picks up existing bronze changes that have not reached silver.
    pending_keys_df = pending_keys(silver.read(), open_df, KEY, START).select(
        KEY, lit(0)
    )
    affected_keys_df = materialize(
        changes_df.select(KEY, _RUN_INDEX).union(pending_keys_df)
    )
    key_filter = KeyFilter.of(affected_keys_df, [KEY])
    folders = [
        table.set_apart(key_filter.matching, key_filter.others)
        for table in (bronze, silver)
    ]
    unchanged_folders = frozenset(itertools.chain(*folders))

    affected_df = key_filter.matching(
        bronze.read_open(bronze.latest().outside(unchanged_folders))
    )
    recheck_keys_df = materialize(_get_recheck_keys(affected_df, min(run_inputs)))
    for run_index, run in enumerate(run_inputs):
        # Rows with a null id are inserted into silver again on every run.
        keys_df = (
            affected_keys_df.filter((col(_RUN_INDEX) == run_index) | isnull(KEY))
            .select(KEY)
            .union(recheck_keys_df)
        )
        scope = Scope(KeyFilter.of(keys_df, [KEY]).matching, unchanged_folders)
        yield run, changes_df.filter(col(_RUN_INDEX) == run_index).drop(
            _RUN_INDEX
        ), scope


def _get_recheck_keys(open_df: DataFrame, first_run: Run) -> DataFrame:
    """Return ids that may need several refreshes: their rows can conflict or postdate the run."""
    needs_recheck = (count("*") > 1) | (
        F.max(START) > timestamp_ntz_lit(first_run.time)
    )
    return (
        open_df.groupBy(KEY)
        .agg(needs_recheck.alias("recurs"))
        .filter("recurs")
        .select(KEY)
    )


def _union_with_run_index(run_inputs: Mapping[Run, Delivery]) -> DataFrame:
    """Union the records of all runs, tagged with their run index. The feed is scanned only once."""
    dfs, time_index_entries, feed_df = [], [], None
    for run_index, (run, run_input) in enumerate(run_inputs.items()):
        if run.source == API:
            dfs.append(
                run_input.select(*FIELDS, *READ_ORDER, lit(run_index).alias(_RUN_INDEX))
            )
        else:
            feed_df = run_input.feed
            time_index_entries += [timestamp_ntz_lit(run.time), lit(run_index)]
    if time_index_entries:
        run_index = create_map(*time_index_entries)[col(BATCH_TS)].alias(_RUN_INDEX)
        dfs.append(
            feed_df.filter(col(BATCH_TS).isin(time_index_entries[::2])).select(
                *FIELDS, RECORD_NO, run_index
            )
        )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
