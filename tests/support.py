"""Helpers that build small tables and compare results."""

from __future__ import annotations

import json
import math
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.listings import FIELDS
from tierhouse.runtime import BROADCAST_BYTES, create_report_df
from tierhouse.sources.api import REQUEST_LOG_SCHEMA
from tierhouse.sources.tables import Table

# Settings that make Spark shuffle and partition small tables as it would large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_BYTES.setting: "-1",
}


def create_df(spark, rows: list[dict], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_report_df(spark, rows, schema)


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> str:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def day(offset: float) -> datetime:
    """Return the timestamp ``offset`` days after 2025-05-01."""
    return datetime(2025, 5, 1) + timedelta(days=offset)


def make_listing(key: str | None, **values) -> dict:
    """Build a valid raw listing from synthetic defaults, overridden by ``values``."""
    defaults = {
        "name": "Mill",
        "brewery_type": "micro",
        "city": "Elby",
        "state": "Wen",
        "country": "Ost",
    }
    return {**dict.fromkeys(FIELDS), "id": key, **defaults, **values}


def version(key: str | None, start: float, end: float | None = None, **values) -> dict:
    """Build a bronze row with its validity interval given as day offsets."""
    validity = {
        "start_timestamp": day(start),
        "end_timestamp": None if end is None else day(end),
    }
    return make_listing(key, **validity, **values)


def make_feed_record(
    record_no: int, batch_day: float, key: str | None, **values
) -> dict:
    return make_listing(
        key,
        **{
            "record_no": record_no,
            "batch_ts": day(batch_day),
            "landed_at": day(batch_day),
            **values,
        },
    )


def request(
    fetch_id: int, page: int, body, attempt: int = 1, status: int | None = 200
) -> dict:
    """Build a request log row, serializing ``body`` to JSON if it is a list."""
    body_text = json.dumps(body) if isinstance(body, list) else body
    values = (fetch_id, page, attempt, day(7), status, body_text)
    return dict(zip(REQUEST_LOG_SCHEMA.names, values))


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle data file written by the session."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    sizes = {}
    for file in (
        file
        for local_dir in local_dirs
        for file in Path(str(local_dir)).glob("*/shuffle_*.data")
    ):
        with suppress(FileNotFoundError):
            sizes[file] = file.stat().st_size
    return sizes


def run_duckdb_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that two tables are equal, ignoring row order and small floating-point differences."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row.keys() == expected_row.keys() and all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        )
        assert rows_match, f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_commit(table_path: str):
    """Inject a failure between a table's file writes and its commit, and expect the block to raise."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, commit):
        if table.path == table_path:
            raise RuntimeError("stopped for the test")
        return original_publish(table, commit)

    with patch.object(Table, "_publish", publish_or_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [value for value in values if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
