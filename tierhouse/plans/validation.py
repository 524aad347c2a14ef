"""The validation jobs: keep listings with a missing required field out of gold."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.errors import InvalidRowsError
from tierhouse.listings import REQUIRED_COLUMNS
from tierhouse.operators.quality import (
    NULL_FIELDS,
    invalid_rows,
    null_report,
    filter_valid_rows,
)
from tierhouse.plans.lake import silver_table
from tierhouse.runtime import create_report_df
from tierhouse.sources.commits import Commit
from tierhouse.sources.tables import Table, extend_schema

logger = logging.getLogger(__name__)


def run_validation(
    spark: SparkSession, silver_path: str, gate: bool = True
) -> DataFrame:
    """Count and log the invalid silver rows, and return the one-row report.

    If ``gate`` is true, any invalid row raises ``InvalidRowsError``.
    """
    report_df = null_report(silver_table(spark, silver_path).read(), REQUIRED_COLUMNS)
    report = report_df.first().asDict()
    level = logging.INFO if report["passed"] else logging.WARNING
    logger.log(level, "%d invalid rows in %s", report["invalid_rows"], silver_path)
    if gate and not report["passed"]:
        raise InvalidRowsError(report["invalid_rows"], silver_path)
    return create_report_df(spark, [report], report_df.schema)


def get_quarantine_table(
    spark: SparkSession, path: str, row_schema: StructType
) -> Table:
    """Return the table of quarantined rows and the names of their null fields."""
    return Table(spark, path, extend_schema(row_schema, f"{NULL_FIELDS} string"))


def quarantine_invalid_rows(df: DataFrame, quarantine_path: str) -> Commit:
    """Overwrite the quarantine table with the rows that are missing a required field."""
    quarantine = get_quarantine_table(df.sparkSession, quarantine_path, df.schema)
    commit = quarantine.overwrite(invalid_rows(df, REQUIRED_COLUMNS))
    if commit.counts["rows"]:
        logger.warning(
            "Set %d invalid rows aside in %s", commit.counts["rows"], quarantine_path
        )
    return commit


def split_silver(
    spark: SparkSession, silver_path: str, valid_path: str, quarantine_path: str
) -> None:
    """Split a single version of silver into a table of valid rows and a quarantine table."""
    silver_df = silver_table(spark, silver_path).read()
    quarantine_invalid_rows(silver_df, quarantine_path)
    silver_table(spark, valid_path).overwrite(
        filter_valid_rows(silver_df, REQUIRED_COLUMNS)
    )
