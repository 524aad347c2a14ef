"""The download archive: every raw API response, including extra keys and corrupt bodies."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import MissingTableError
from tierhouse.sources.api import MAX_ATTEMPTS, PageSource, RecordedApi
from tierhouse.sources.files import Folder
from tierhouse.sources.inputs import API_PAGES
from tierhouse.sources.pages import compute_page_outcomes, get_issued_requests

_COMPLETION_MARKER = "_finished"


@dataclass(frozen=True)
class ArchivingApi:
    """A source that writes each download to a new archive folder named after its run time.

    Each folder is a data folder containing only the ``api_pages`` table, so the download reports
    can run on it and a ``RecordedApi`` can replay it.
    """

    source: PageSource
    archive_path: str
    run_time: datetime

    @property
    def max_attempts(self) -> int:
        return self.source.max_attempts

    def request_log(self, spark: SparkSession) -> DataFrame:
        archive = Folder(spark, self.archive_path)
        timestamp = _format_run_time(self.run_time)
        folder_name = f"{timestamp}-{len(archive.matches(f'{timestamp}-*')) + 1:04d}"
        log_df = self.source.request_log(spark)
        issued_df = get_issued_requests(
            log_df, compute_page_outcomes(log_df, self.max_attempts), self.max_attempts
        )
        issued_df.write.parquet(API_PAGES.path(f"{self.archive_path}/{folder_name}"))
        archive.publish_text(f"{folder_name}/{_COMPLETION_MARKER}", "")
        return log_df


def load_archived_download(
    spark: SparkSession,
    archive_path: str,
    run_time: datetime,
    max_attempts: int = MAX_ATTEMPTS,
) -> RecordedApi:
    """Return a source that replays the latest fully archived download of a run."""
    archive = Folder(spark, archive_path)
    for folder_name in reversed(archive.matches(f"{_format_run_time(run_time)}-*")):
        if archive.has(f"{folder_name}/{_COMPLETION_MARKER}"):
            return RecordedApi(
                API_PAGES.path(f"{archive_path}/{folder_name}"), max_attempts
            )
    raise MissingTableError(f"{archive_path} holds no download of {run_time}")


def archive_download(
    spark: SparkSession, source: PageSource, archive_path: str, run_time: datetime
) -> RecordedApi:
    """Download into the archive, and return a source that replays the download."""
    ArchivingApi(source, archive_path, run_time).request_log(spark)
    return load_archived_download(spark, archive_path, run_time, source.max_attempts)


def _format_run_time(run_time: datetime) -> str:
    return run_time.strftime("%Y%m%dT%H%M%S.%f")
