"""Helpers for running vectorized Python on a DataFrame's Arrow batches in bounded memory."""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.llm.arrays import counts_to_offsets, run_offsets

Columns = Sequence[np.ndarray | pa.Array | list]

# Temporary arrays are tens of times larger than the text. At this size most fit in the CPU cache.
SLICE_BYTES = 1 << 20
_GROUPS_PER_BATCH = 256

# The executor and Python worker hold several copies of each batch, which can reach 64 MB with
# Spark's defaults. This limit applies unless the session configures its own.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of about ``slice_bytes`` bytes."""
    byte_offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    return itertools.starmap(
        slice, itertools.pairwise(run_offsets(byte_offsets // slice_bytes))
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty and invalid UTF-8 becomes U+FFFD."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    return [(text or b"").decode(errors="replace") for text in raw_texts]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns in ``output_schema`` order."""
    _set_worker_pythonpath(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)
        # Workers are reused across tasks, so free unused Arrow memory before the next operator.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def map_text_slices(
    df: DataFrame, func: Callable[..., Columns], output_schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to the columns of each small batch slice. The first column is the text."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.column(0)):
                yield func(*batch[row_slice].columns)

    return map_batches(df, process_slices, output_schema)


def with_text_columns(
    df: DataFrame,
    input_columns: Sequence[Column | str],
    func: Callable[..., Columns],
    output_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``output_schema`` columns, computed from ``input_columns`` (text column first).

    Only the input columns are sent to Python. Outputs replace existing columns of the same name.
    """
    _set_worker_pythonpath(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        output_batches = (
            _to_record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in iter_text_slices(columns[0], slice_bytes)
        )
        return pa.concat_batches(output_batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into each filter on its outputs.
    text_udf = arrow_udf(process_batch, schema).asNondeterministic()
    temp_column = f"_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_column, text_udf(*input_columns))
    return result_df.withColumns(
        {name: col(temp_column)[name] for name in schema.names}
    ).drop(temp_column)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group batches sorted by the integer column ``key`` into (key value, batches) pairs."""
    chunks = (
        batch[start:stop]
        for batch in batches
        for start, stop in itertools.pairwise(run_offsets(batch[key].to_numpy()))
    )
    return itertools.groupby(chunks, lambda chunk: chunk[key][0].as_py())


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    output_schema: str,
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``func`` to each group. Groups must be small.

    ``applyInArrow`` sends each group to Python separately, and that overhead dominates when most
    groups have only two or three rows.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = (
            func(pa.concat_batches(chunks))
            for _, chunks in iter_sorted_groups(batches, key)
        )
        while batch_results := list(itertools.islice(results, _GROUPS_PER_BATCH)):
            yield [np.concatenate(column) for column in zip(*batch_results)]

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_groups, output_schema
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(data_type)
            if isinstance(column, pa.Array)
            else pa.array(column, data_type)
        )
        for column, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _set_worker_pythonpath(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    # Let local workers import a source checkout that is neither installed nor shipped to executors.
    environment = spark.sparkContext.environment
    python_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    repo_root = str(Path(__file__).resolve().parents[2])
    if repo_root not in python_paths:
        environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, repo_root])
        )
