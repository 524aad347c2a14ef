"""Lake cleanup: compact small files and report expired writes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.plans.lake import report_path
from tierhouse.runtime import create_report_df
from tierhouse.sources.files import Folder
from tierhouse.sources.tables import Table

_REPORT_SCHEMA = """
    layer string, row_count long, files_before long, files_after long,
    expired_writes long, expired_bytes long
"""


def expired_table(spark: SparkSession, table_path: str) -> Table:
    """Return the table of expired directories found by the last cleanup."""
    schema = StructType.fromDDL("path string, bytes long")
    return Table(spark, report_path(table_path, "expired"), schema)


def clean_up(
    spark: SparkSession,
    tables: Mapping[str, Table],
    older_than: timedelta | None = None,
) -> DataFrame:
    """Compact small files in each existing table and return one report row per table.

    With ``older_than``, writes that have been superseded or orphaned for that long are listed in
    the table's ``reports/expired``. They hold no committed rows, and deletion is left to the
    storage system's retention job. ``older_than`` must exceed both the longest query duration and
    the replay window.
    """
    report_rows = []
    for layer, table in tables.items():
        if not table.exists():
            continue
        files_before, files_after = (
            len(table.files(commit_fn())) for commit_fn in (table.latest, table.fold)
        )
        report_row = {
            "layer": layer,
            "files_before": files_before,
            "files_after": files_after,
        }
        if older_than is not None:
            report_row |= _report_expired(table, older_than)
        report_rows.append({**report_row, "row_count": table.read().count()})
    return create_report_df(spark, report_rows, StructType.fromDDL(_REPORT_SCHEMA))


def _report_expired(table: Table, retention: timedelta) -> dict[str, int]:
    cutoff = datetime.now(timezone.utc).replace(tzinfo=None) - retention
    sizes = {
        path: Folder(table.spark, path).bytes_held()
        for path in table.unused_folders(cutoff)
    }
    report = expired_table(table.spark, table.path)
    report_rows = [{"path": path, "bytes": size} for path, size in sizes.items()]
    report.overwrite(create_report_df(table.spark, report_rows, report.schema))
    return {"expired_writes": len(sizes), "expired_bytes": sum(sizes.values())}
