"""Landing job: download API records and store them as JSON."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode, map_keys
from pyspark.sql.types import StructType

from tierhouse.listings import NEW_FIELDS, NEW_FIELDS_COLUMN, RECORD_SCHEMA
from tierhouse.operators.counts import count_by
from tierhouse.plans.lake import landing_table, report_path
from tierhouse.sources.api import PageSource
from tierhouse.sources.commits import Progress
from tierhouse.sources.pages import (
    build_fetch_report,
    extract_fetched_records,
    compute_page_outcomes,
)
from tierhouse.sources.tables import Table

logger = logging.getLogger(__name__)

_FETCH_REPORT_SCHEMA = """
    fetch_id long, complete boolean, last_page int, records long, failed_attempts long
"""


def fetch_report_table(spark: SparkSession, landing_path: str) -> Table:
    """Return the table of per-fetch outcomes for the latest download."""
    return Table(
        spark,
        report_path(landing_path, "fetches"),
        StructType.fromDDL(_FETCH_REPORT_SCHEMA),
    )


def new_fields_table(spark: SparkSession, landing_path: str) -> Table:
    """Return the table of record counts per undeclared field, from the last run tracking them."""
    schema = StructType.fromDDL("field string, records long")
    return Table(spark, report_path(landing_path, "new_fields"), schema)


def run_landing(
    spark: SparkSession,
    source: PageSource,
    landing_path: str,
    run_time: datetime,
    needs_all: bool = False,
    include_new_fields: bool = False,
    bronze_version: int = 0,
) -> bool:
    """Overwrite the landing table with the records from complete fetches.

    Returns whether any fetch completed or, with ``needs_all``, whether all did. On failure the
    table is unchanged, so a retry downloads again after an outage but reuses a successful landing.
    ``include_new_fields`` also stores and reports undeclared fields. Landed data is only reused for
    the same ``bronze_version``, so a rolled-back run triggers a new download.
    """
    landing = landing_table(spark, landing_path)
    report = fetch_report_table(spark, landing_path)
    requirement = (
        f"{'all' if needs_all else 'some'} fetches for version {bronze_version}"
    )
    progress = Progress.of_run(run_time, requirement)
    latest_commit = landing.latest()
    if latest_commit.stands_at(progress) and include_new_fields == bool(
        latest_commit.added_columns
    ):
        return True

    request_log = source.request_log(spark)
    pages = compute_page_outcomes(request_log, source.max_attempts)
    fetch_counts = report.overwrite(
        build_fetch_report(pages), counts={"complete": col("complete")}
    ).counts
    if incomplete_count := fetch_counts["rows"] - fetch_counts["complete"]:
        logger.warning(
            "%d fetches are incomplete and not landed; see %s",
            incomplete_count,
            report.path,
        )
    if not fetch_counts["complete"] or (needs_all and incomplete_count):
        return False

    new_fields_col, added_columns = (
        (NEW_FIELDS, NEW_FIELDS_COLUMN) if include_new_fields else (None, None)
    )
    records = extract_fetched_records(
        request_log, pages, report.read(), RECORD_SCHEMA, new_fields_col
    )
    landing.reset(records, progress, added_columns)
    if include_new_fields:
        fields = landing.read().select(explode(map_keys(NEW_FIELDS)).alias("field"))
        new_fields_table(spark, landing_path).overwrite(
            count_by(fields, ["field"], "records")
        )
    return True
