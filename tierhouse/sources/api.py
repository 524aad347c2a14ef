"""Live and recorded sources for the paginated directory API.

Both produce a log with the same schema and one row per request. The responses are interpreted
downstream, in ``tierhouse.sources.pages``.
"""

from __future__ import annotations

import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tierhouse.runtime import materialize

# Pagination settings: records requested per page, and maximum attempts per page.
PAGE_SIZE = 50
MAX_ATTEMPTS = 3
FIRST_ERROR_STATUS = 400

REQUEST_LOG_SCHEMA = (
    StructType()
    .add("fetch_id", LongType())
    .add("page", IntegerType())
    .add("attempt", IntegerType())
    .add("requested_at", TimestampNTZType())
    .add("status", IntegerType())
    .add("body", StringType())
)

Response = tuple[int | None, str | None]


class PageSource(Protocol):
    """A source that provides a request log."""

    max_attempts: int

    def request_log(self, spark: SparkSession) -> DataFrame:
        """Return one row per fetch, page and attempt. Rereading the result gives the same rows."""


@dataclass(frozen=True)
class RecordedApi:
    """A request log stored as Parquet, replayed in place of the live API."""

    path: str
    max_attempts: int = MAX_ATTEMPTS

    def request_log(self, spark: SparkSession) -> DataFrame:
        log_df = spark.read.schema(REQUEST_LOG_SCHEMA).parquet(self.path)
        # Response bodies compress so well that a few small files can hold work for every core.
        parallelism = spark.sparkContext.defaultParallelism
        return (
            log_df.repartition(parallelism, "fetch_id", "page")
            if len(log_df.inputFiles()) < parallelism
            else log_df
        )


def http_get(url: str, timeout_seconds: float) -> Response:
    """Return the status and body of a GET request; both are None without a readable response."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8-sig")
    except urllib.error.HTTPError as error:
        return error.code, None
    except (OSError, http.client.HTTPException, UnicodeDecodeError):
        return None, None


@dataclass(frozen=True)
class HttpApi:
    """The live API, downloaded by the executors.

    Each entry of ``slices`` holds the query parameters of one fetch, such as a country filter;
    fetches are numbered from 1. A fetch is split across ``readers`` tasks: reader k requests
    pages k, k + readers, ... until a page is empty or fails on every attempt.
    """

    url: str
    slices: Sequence[Mapping[str, str]] = ({},)
    readers: int = 4
    page_size: int = PAGE_SIZE
    max_attempts: int = MAX_ATTEMPTS
    timeout_seconds: float = 30.0
    retry_pause_seconds: float = 1.0
    get: Callable[[str, float], Response] = http_get

    def request_log(self, spark: SparkSession) -> DataFrame:
        """Download all pages now. The log is checkpointed because responses may change."""
        num_tasks = len(self.slices) * self.readers
        tasks_df = spark.range(num_tasks, numPartitions=num_tasks)
        return materialize(tasks_df.mapInArrow(self._download, REQUEST_LOG_SCHEMA))

    def page_url(self, fetch_id: int, page: int) -> str:
        query = {**self.slices[fetch_id - 1], "page": page, "per_page": self.page_size}
        return f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(query)}"

    def _download(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(REQUEST_LOG_SCHEMA)
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            slice_index, reader_index = divmod(task_id, self.readers)
            for page in itertools.count(reader_index + 1, self.readers):
                log_rows, record_count = self._request_page(slice_index + 1, page)
                yield pa.RecordBatch.from_pylist(log_rows, schema)
                if not record_count:
                    break

    def _request_page(self, fetch_id: int, page: int) -> tuple[list[dict], int | None]:
        """Fetch a page with retries. Return the attempt log and record count (None on failure)."""
        log_rows = []
        for attempt in range(1, self.max_attempts + 1):
            time.sleep(self.retry_pause_seconds * (attempt - 1))
            now = datetime.now(timezone.utc).replace(tzinfo=None)
            status, body = self.get(self.page_url(fetch_id, page), self.timeout_seconds)
            log_values = (fetch_id, page, attempt, now, status, body)
            log_rows.append(dict(zip(REQUEST_LOG_SCHEMA.names, log_values)))
            record_count = _count_records(status, body)
            if record_count is not None:
                return log_rows, record_count
        return log_rows, None


def _count_records(status: int | None, body: str | None) -> int | None:
    if status is None or status >= FIRST_ERROR_STATUS or body is None:
        return None
    try:
        # NaN and Infinity are not valid JSON; int() rejects them with a ValueError.
        payload = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    is_valid_page = isinstance(payload, list) and all(
        isinstance(item, dict) for item in payload
    )
    return len(payload) if is_valid_page else None
