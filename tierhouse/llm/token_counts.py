"""Count the tokens of each document in flat token files that have no index.

Each file contains only fixed-width token ids, with a separator id after each document. It is split
into blocks that tasks read and scan independently, so a file may be of any size. A block alone does
not show where its first document starts or how many precede it; a prefix scan over the blocks of
its file supplies both.

Spark has no byte-range reader, so tasks fetch their blocks through ``pyarrow.fs``. On a filesystem
that only Spark can open, a task reads a whole file and splits it into the same blocks.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, substring

from tierhouse.llm.batches import Columns, map_batches
from tierhouse.operators.running import previous, sum_before, with_window_aggregates
from tierhouse.runtime import materialize_as_parquet

logger = logging.getLogger(__name__)

BLOCK_TOKENS = 1 << 22

_BLOCKS_PER_TASK = 16
# A block with many separators emits its documents across several rows.
_DOCUMENTS_PER_ROW = 4096


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the NumPy dtype of the token ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        return np.dtype(self.dtype).itemsize


def count_tokens_at(
    spark: SparkSession,
    path: str,
    layout: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Like ``count_tokens``, for a directory or glob on any filesystem that Spark supports.

    If ``pyarrow.fs`` cannot open the files, an executor must hold one whole file per task, and
    Spark rejects files above ``spark.sql.sources.binaryFile.maxLength``, which is 2 GB at most.
    """
    files = _read_binary_files(spark, path).filter("length > 0")
    if all(_can_open(file.path) for file in files.select("path").take(1)):
        return count_tokens(files, layout, block_tokens)
    block_bytes = block_tokens * layout.width
    # Using the content's length makes Spark fetch it from the row once, not once per block.
    blocks = files.withColumn(
        "first_byte", _block_starts(F.length("content"), block_bytes)
    )
    content = substring("content", col("first_byte") + 1, block_bytes).alias("content")
    return _extract_documents(
        blocks.select("path", "length", "first_byte", content), layout, block_bytes
    )


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of files in a directory or glob, without reading them."""
    return _read_binary_files(spark, path).select("path", "length")


def count_tokens(
    files: DataFrame, layout: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return one row per document in ``files``, a listing of ``path`` and ``length`` in bytes.

    Returns ``path``, ``document`` (zero-based index in the file), ``start`` (token offset),
    ``n_tokens`` (excluding the separator) and ``terminated``. A document may span any number of
    blocks, and consecutive separators delimit an empty one. Any data after the last separator is
    a document that is not ``terminated``; a truncated id at its end is not counted.

    Empty files and rows with a null are skipped, a file listed twice is read once, and other
    columns are ignored. Tasks read byte ranges through ``pyarrow.fs``, which must support the
    filesystem.
    """
    block_bytes = block_tokens * layout.width
    non_empty_files = files.filter("path IS NOT NULL AND length > 0")
    unique_files = non_empty_files.groupBy("path").agg(F.max("length").alias("length"))
    blocks = unique_files.withColumn(
        "first_byte", _block_starts(col("length"), block_bytes)
    )
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(blocks.count() / _BLOCKS_PER_TASK), parallelism)
    return _extract_documents(blocks.repartition(num_partitions), layout, block_bytes)


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _block_starts(length: Column, block_bytes: int) -> Column:
    return explode(sequence(lit(0), length.cast("long") - 1, lit(block_bytes)))


def _extract_documents(
    blocks: DataFrame, layout: TokenFormat, block_bytes: int
) -> DataFrame:
    """Scan the blocks for documents, and resolve those that cross block boundaries."""
    scanned_df = map_batches(
        blocks,
        partial(_scan_blocks, layout, block_bytes),
        """path string, last_end long,
           documents array<struct<start: long, end: long, terminated: boolean>>""",
    )
    offsets_df = with_window_aggregates(
        materialize_as_parquet(scanned_df),
        ["path"],
        ["last_end"],
        documents_before=sum_before(F.size("documents")),
        end_before=previous(col("last_end")),
    )
    documents = offsets_df.selectExpr(
        "path",
        "documents_before",
        "end_before",
        "posexplode(documents) AS (number, found)",
    )
    start = coalesce("found.start", col("end_before") + 1, lit(0))
    return documents.select(
        "path",
        (col("documents_before") + col("number")).alias("document"),
        start.alias("start"),
        (col("found.end") - start).alias("n_tokens"),
        "found.terminated",
    )


def _scan_blocks(
    layout: TokenFormat, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the documents that end in each block. The first in each row has a null ``start``."""
    for batch in batches:
        for block in batch.to_pylist():
            content = block.get("content") or _read_block(block_bytes, **block)
            ends, terminated = _find_document_ends(
                layout, content, block["first_byte"], block["length"]
            )
            for offset in range(0, len(ends), _DOCUMENTS_PER_ROW):
                part = slice(offset, offset + _DOCUMENTS_PER_ROW)
                count = len(ends[part])
                starts = pa.array(
                    np.roll(ends[part], 1) + 1, mask=np.arange(count) == 0
                )
                documents = pa.StructArray.from_arrays(
                    [starts, ends[part], terminated[part]],
                    ["start", "end", "terminated"],
                )
                document_list = pa.ListArray.from_arrays([0, count], documents)
                yield [block["path"]], ends[part][-1:], document_list


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )
    return fs.open_input_file(fs_path)


def _can_open(path: str) -> bool:
    try:
        _open(path).close()
    except (OSError, pa.ArrowException) as error:
        logger.warning(
            "Reading whole files, as pyarrow cannot open %s: %s", path, error
        )
        return False
    return True


def _read_block(block_bytes: int, path: str, length: int, first_byte: int) -> bytes:
    size = min(block_bytes, length - first_byte)
    with _open(path) as file:
        content = file.read_at(size, first_byte)
    if len(content) < size:
        raise OSError(f"{path} is shorter than the {length} bytes that were listed")
    return content


def _find_document_ends(
    layout: TokenFormat, content: bytes, first_byte: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the file token offsets where a block's documents end, and which end at a separator."""
    size, width = len(content), layout.width
    tokens = np.frombuffer(content, layout.dtype, size // width)
    separators = np.flatnonzero(tokens == layout.separator)
    ends = separators + first_byte // width
    has_final_separator = len(ends) and (ends[-1] + 1) * width == length
    if first_byte + size == length and not has_final_separator:
        ends = np.append(ends, length // width)
    return ends, np.arange(len(ends)) < len(separators)
