"""Exceptions that abort a job."""


class JobError(ValueError):
    """A job aborted intentionally, leaving its target table unchanged."""


class MissingTableError(JobError):
    """An input table has never been written."""


class EmptyDataError(JobError):
    """An input or a result has no rows."""


class IncompleteFetchError(JobError):
    """Too few paginated fetches reached their last page."""


class DuplicateKeyError(JobError):
    """A snapshot that requires unique keys contains a duplicate key."""


class ConcurrentWriteError(JobError):
    """Another job committed to the table while this job was running."""


class LateRunError(JobError):
    """A missed run is older than runs already applied and can only be loaded by a replay."""


class InvalidRowsError(JobError):
    """Rows are missing a value in a required column."""

    def __init__(self, invalid_rows: int, table: str) -> None:
        super().__init__(f"{invalid_rows} rows of {table} lack a required value")
        self.invalid_rows = invalid_rows
