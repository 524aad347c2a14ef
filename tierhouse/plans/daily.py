"""Daily pipeline: bronze, silver, validation and gold, each reading persisted upstream output.

Bronze and silver track their committed runs, so an interrupted run can simply be rerun:
completed steps are skipped and the incomplete step is retried.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.errors import InvalidRowsError, JobError
from tierhouse.plans.bronze import run_bronze
from tierhouse.plans.gold import run_gold
from tierhouse.plans.lake import LakePaths, bronze_table, silver_table
from tierhouse.plans.silver import run_silver
from tierhouse.plans.validation import run_validation, quarantine_invalid_rows
from tierhouse.runtime import create_report_df
from tierhouse.sources.api import PageSource

logger = logging.getLogger(__name__)

SUCCESS = "success"
FAILED = "failed"
UPSTREAM_FAILED = "upstream_failed"


class OnInvalid(Enum):
    """How a run handles listings that are missing a required field."""

    STOP = "stop"
    """Fail validation and leave gold unchanged."""

    QUARANTINE = "quarantine"
    """Keep invalid rows in bronze and silver, copy them to quarantine and omit them from gold."""

    REJECT = "reject"
    """Route invalid records to quarantine before they reach bronze."""


@dataclass(frozen=True)
class StepResult:
    """Outcome of a step. ``row_count`` counts its table's rows, or invalid rows for validation."""

    step_no: int
    step: str
    state: str
    row_count: int | None = None


@dataclass(frozen=True)
class RunReport:
    """Results of all four steps, and the error if one failed."""

    steps: tuple[StepResult, ...]
    error: JobError | None

    def raise_on_failure(self) -> None:
        if self.error:
            raise self.error

    def to_frame(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromDDL(
            "step_no int, step string, state string, row_count long"
        )
        return create_report_df(spark, [asdict(step) for step in self.steps], schema)


def run_daily(
    spark: SparkSession,
    source: PageSource,
    paths: LakePaths,
    run_time: datetime,
    on_invalid: OnInvalid = OnInvalid.STOP,
    **bronze_options: bool,
) -> RunReport:
    """Run the steps in order until one raises ``JobError``. Earlier writes are not rolled back.

    ``bronze_options``, such as ``needs_all``, are passed to ``run_bronze``.
    """
    if on_invalid is not OnInvalid.STOP and not paths.quarantine:
        raise JobError(
            f"A quarantine path is needed to {on_invalid.value} invalid rows"
        )

    def bronze() -> int:
        rejects_path = paths.quarantine if on_invalid is OnInvalid.REJECT else None
        table_paths = (paths.landing, paths.bronze)
        run_bronze(
            spark,
            source,
            *table_paths,
            run_time,
            rejects_path=rejects_path,
            **bronze_options,
        )
        return bronze_table(spark, paths.bronze).size()

    def silver() -> int:
        run_silver(spark, paths.bronze, paths.silver, run_time)
        return silver_table(spark, paths.silver).size()

    def validation() -> int:
        if on_invalid is OnInvalid.QUARANTINE:
            listings = silver_table(spark, paths.silver).read()
            return quarantine_invalid_rows(listings, paths.quarantine).counts["rows"]
        run_validation(spark, paths.silver)
        return 0

    def gold() -> int:
        valid_only = on_invalid is OnInvalid.QUARANTINE
        return run_gold(spark, paths.silver, paths.gold, valid_only).counts["rows"]

    results, error = [], None
    for step_no, step in enumerate((bronze, silver, validation, gold), start=1):
        if error:
            results.append(StepResult(step_no, step.__name__, UPSTREAM_FAILED))
            continue
        try:
            results.append(StepResult(step_no, step.__name__, SUCCESS, step()))
        except JobError as exc:
            logger.error("Step %s failed: %s", step.__name__, exc)
            invalid_rows = (
                exc.invalid_rows if isinstance(exc, InvalidRowsError) else None
            )
            results.append(StepResult(step_no, step.__name__, FAILED, invalid_rows))
            error = exc
    return RunReport(tuple(results), error)
