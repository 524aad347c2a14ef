"""The silver job: maintain the current, cleaned values of every listing."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StringType, StructType

from tierhouse.errors import JobError
from tierhouse.functions.rows import digest
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import CLEAN_SCHEMA, COORDINATES, KEY, clean_records
from tierhouse.operators.history import ACTION, INSERT, START
from tierhouse.operators.keyed import lookup_join
from tierhouse.operators.quality import require_rows
from tierhouse.operators.upsert import (
    UPDATE,
    UPDATE_TIMESTAMP,
    UpsertResult,
    insert_all,
    upsert,
)
from tierhouse.plans.lake import (
    FULL_SCOPE,
    Scope,
    bronze_table,
    report_path,
    silver_table,
)
from tierhouse.runtime import is_empty, materialize_and_measure
from tierhouse.sources.commits import API, Commit, Run
from tierhouse.sources.tables import HistoryTable, Table

logger = logging.getLogger(__name__)


def get_conflict_table(spark: SparkSession, silver_path: str) -> Table:
    """Return the table of ids the last refresh skipped because their open bronze rows conflict.

    The table is created by the first refresh that finds a conflict.
    """
    return Table(
        spark,
        report_path(silver_path, "conflicts"),
        StructType().add(KEY, StringType()),
    )


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    run_time: datetime,
    scope: Scope = FULL_SCOPE,
) -> Commit:
    """Clean the open bronze rows and upsert them into silver, creating it if needed.

    Fails if bronze is missing or has no open rows, or if silver has applied a later run but not
    this one. Reruns are idempotent. The commit records the ``inserted`` and ``updated`` row
    counts.
    """
    silver = silver_table(spark, silver_path)
    bronze = bronze_table(spark, bronze_path)
    latest_commit = silver.latest()
    run = _get_run_as_of(bronze, run_time)
    if not silver.is_due(run, latest_commit):
        if latest_commit.applied(run).settings != run.settings:
            raise JobError(
                f"{silver_path} had {run} before bronze did; roll both layers back"
            )
        return latest_commit
    if not latest_commit.holds_table:
        return rebuild_silver(spark, bronze_path, silver_path, run_time)

    scoped_df = scope.narrow(silver.read(latest_commit.outside(scope.settled)))
    result = plan_refresh(scoped_df, _read_open_rows(bronze, scope), run_time)
    _log_conflicts(result, get_conflict_table(spark, silver_path))
    return silver.merge(
        result.change,
        settled=scope.settled,
        based_on=latest_commit,
        runs=[run],
        counts=_build_count_conditions(),
    )


def rebuild_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, run_time: datetime
) -> Commit:
    """Build silver from the open bronze rows alone, as an initial load or a full refresh."""
    silver = silver_table(spark, silver_path)
    bronze = bronze_table(spark, bronze_path)
    inserts_df = insert_all(clean_records(_read_open_rows(bronze)), run_time)
    return silver.reset(
        inserts_df,
        runs=[_get_run_as_of(bronze, run_time)],
        counts=_build_count_conditions(),
        allow_empty=False,
    )


def restore_silver(
    spark: SparkSession, bronze_path: str, silver_path: str, restore_point: datetime
) -> Commit:
    """Reset silver to the open rows of a restored bronze table, undoing later updates and inserts.

    A row keeps the latest timestamp, up to the restore point, of a silver row with the same values.
    Any other row is stamped with the restore point, so that later versions can overwrite it.
    """
    silver = silver_table(spark, silver_path)
    # Adding zero normalizes -0.0 to 0.0: the same coordinate, but a different string to hash.
    normalized_coords = {f"_{axis}": col(axis) + 0.0 for axis in COORDINATES}
    row_hash = digest(
        [
            *(name for name in CLEAN_SCHEMA.names if name not in COORDINATES),
            *normalized_coords,
        ]
    )

    def with_row_hash(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(normalized_coords)
            .withColumn("_values", row_hash)
            .drop(*normalized_coords)
        )

    restore_ts = timestamp_ntz_lit(restore_point)
    earlier_df = with_row_hash(
        silver.read_or_empty().filter(col(UPDATE_TIMESTAMP) <= restore_ts)
    )
    latest_timestamps = materialize_and_measure(
        earlier_df.groupBy("_values").agg(
            F.max(UPDATE_TIMESTAMP).alias(UPDATE_TIMESTAMP)
        )
    )
    cleaned_df = with_row_hash(
        clean_records(_read_open_rows(bronze_table(spark, bronze_path)))
    )
    joined_df = lookup_join(cleaned_df, latest_timestamps.join_side, ["_values"]).drop(
        "_values"
    )
    restored_df = joined_df.withColumn(
        UPDATE_TIMESTAMP, coalesce(UPDATE_TIMESTAMP, restore_ts)
    )
    return silver.restore(restored_df, restore_point, allow_empty=False)


def plan_refresh(
    silver_df: DataFrame, open_df: DataFrame, run_time: datetime
) -> UpsertResult:
    """Compute the upsert of the open bronze rows into silver without writing any table."""
    return upsert(silver_df, clean_records(open_df, START), KEY, START, run_time)


def _get_run_as_of(bronze: HistoryTable, run_time: datetime) -> Run:
    """Return the run for a refresh, tied to the last bronze run at exactly this time, if any."""
    *_, bronze_run = [
        Run(run_time, API),
        *(run for run in bronze.latest().runs if run.time == run_time),
    ]
    return Run(run_time, bronze_run.source, {"bronze": bronze_run.version})


def _read_open_rows(bronze: HistoryTable, scope: Scope = FULL_SCOPE) -> DataFrame:
    open_df = bronze.read_open(bronze.latest().outside(scope.settled))
    if is_empty(open_df):
        require_rows(bronze.read_open(), f"the open versions of {bronze.path}")
    return scope.narrow(open_df)


def _build_count_conditions() -> dict[str, Column]:
    return {"inserted": col(ACTION) == INSERT, "updated": col(ACTION) == UPDATE}


def _log_conflicts(result: UpsertResult, conflict_table: Table) -> None:
    if result.conflict_count or conflict_table.latest().counts.get("rows"):
        conflict_table.overwrite(result.conflicts)
    if result.conflict_count:
        message = "%d ids have open versions that disagree; see %s"
        logger.warning(message, result.conflict_count, conflict_table.path)
