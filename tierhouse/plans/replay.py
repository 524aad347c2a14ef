"""Backfill late-arriving snapshots as if all runs had arrived in order.

Bronze and silver are reverted to their versions from before the later runs, and all runs are then
replayed in order. API runs are read from the landing table, so the API is not called again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tierhouse.errors import JobError
from tierhouse.plans.bronze import apply_run, read_landed_records
from tierhouse.plans.catch_up import truncate_journal_after
from tierhouse.plans.gold import run_gold
from tierhouse.plans.lake import LakePaths, bronze_table, landing_table, silver_table
from tierhouse.plans.series import prepare_runs
from tierhouse.plans.silver import run_silver
from tierhouse.plans.validation import run_validation
from tierhouse.sources.commits import API, Commit, Run
from tierhouse.sources.feed import list_snapshots
from tierhouse.sources.tables import Table

logger = logging.getLogger(__name__)


def replay_late_snapshots(feed_df: DataFrame, paths: LakePaths) -> list[Run]:
    """Apply every feed snapshot that is missing from bronze, and return the runs applied.

    The feed must also contain the later snapshots that need replaying, or the job fails before it
    changes anything. Gold is overwritten at the end if silver passes validation. Until then readers
    see bronze and silver as of some earlier run. If the job is interrupted, rerun it.
    """
    spark = feed_df.sparkSession
    bronze = bronze_table(spark, paths.bronze)
    silver = silver_table(spark, paths.silver)
    latest_commit = bronze.latest()
    run_inputs = {
        Run(snapshot.run_time): snapshot for snapshot in list_snapshots(feed_df)
    }
    # List recorded runs first so that deduplication keeps them, since they carry their settings.
    pending_runs = sorted({*latest_commit.undone, *run_inputs} - {*latest_commit.runs})

    if pending_runs:
        target = _before(bronze, pending_runs[0])
        pending_runs = sorted({*latest_commit.runs, *pending_runs} - {*target.runs})
        for run in pending_runs:
            if run.source == API:
                run_inputs[run] = read_landed_records(
                    landing_table(spark, paths.landing), run
                )
            elif run not in run_inputs:
                raise JobError(
                    f"The feed lacks the records of {run}, which must be made again"
                )
        _revert_tables([(silver, _before(silver, pending_runs[0])), (bronze, target)])
        truncate_journal_after(
            spark, paths.bronze, target.runs[-1].time if target.runs else None
        )

    # The last run may have been interrupted between its bronze and silver steps.
    for run in bronze.latest().runs[-1:]:
        if not silver.latest().runs_after(run):
            run_silver(spark, paths.bronze, paths.silver, run.time)
    for run, records_df, scope in prepare_runs(
        {run: run_inputs[run] for run in pending_runs}, bronze, silver
    ):
        logger.info("Making %s", run)
        apply_run(records_df, bronze, run, scope=scope)
        run_silver(spark, paths.bronze, paths.silver, run.time, scope)
    if (
        silver.exists()
        and run_validation(spark, paths.silver, gate=False).first().passed
    ):
        run_gold(spark, paths.silver, paths.gold)
    return pending_runs


def _before(table: Table, first_run: Run) -> Commit:
    """Return the table's last commit that includes neither ``first_run`` nor any later run."""
    commit = table.latest()
    while versions := [run.version for run in commit.runs if not run < first_run]:
        commit = table.commit(min(versions) - 1)
    return commit


def _revert_tables(targets: list[tuple[Table, Commit]]) -> None:
    to_revert = [
        (table, target) for table, target in targets if target != table.latest()
    ]
    for table, target in to_revert:
        table.require_revertible(target)
    for table, target in to_revert:
        table.revert(target)
