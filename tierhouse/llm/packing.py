"""Pack documents into training sequences by best-fit decreasing (Ding et al., 2024).

A document is split only if it exceeds the sequence length, giving full windows and at most one
remainder. Remainders are assigned, longest first, to the open sequence with the tightest fit.
The algorithm is sequential, so documents are hashed into pools that tasks pack independently.
A few thousand documents per pool is enough to keep padding to a fraction of a percent.

Texts are shuffled once, before tokenization, because they are smaller than their token ids.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tierhouse.llm import arrays
from tierhouse.llm.batches import (
    Columns,
    map_batches,
    iter_sorted_groups,
    iter_text_slices,
)
from tierhouse.llm.encoding import encode
from tierhouse.llm.rows import pack_row, unpack_row
from tierhouse.runtime import materialize_as_parquet, create_report_df

_MAX_ENCODE_BATCH_BYTES = 4 << 20
# Number of low bits in a sequence id for the index within its pool. The high bits are the pool id.
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: tokenizer JSON, end-of-document token id, sequence length and pool size."""

    tokenizer: str = field(repr=False)
    end_id: int
    window: int = 2048
    pool_documents: int = 8192


class CapacityTree:
    """Max segment tree that indexes open sequences by remaining capacity."""

    def __init__(self, window: int) -> None:
        self._leaves = 1 << window.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[int]] = {}

    def add(self, sequence_id: int, capacity: int) -> None:
        self._sequences.setdefault(capacity, []).append(sequence_id)
        self._update(capacity, capacity)

    def pop_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as (sequence id, capacity), or None if nothing fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        capacity = node - self._leaves
        sequence_id = self._sequences[capacity].pop()
        if not self._sequences[capacity]:
            self._update(capacity, 0)
        return sequence_id, capacity

    def _update(self, capacity: int, max_capacity: int) -> None:
        node = self._leaves + capacity
        while node and self._largest[node] != max_capacity:
            self._largest[node] = max_capacity
            max_capacity = max(max_capacity, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a sequence id and offset to each chunk. Lengths must be 1 to ``window`` tokens."""
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    tree, num_sequences = CapacityTree(window), 0
    order = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(order.tolist(), lengths[order].tolist()):
        sequence_id, capacity = tree.pop_tightest(length) or (num_sequences, window)
        num_sequences = max(num_sequences, sequence_id + 1)
        sequence_ids[chunk_idx], offsets[chunk_idx] = sequence_id, window - capacity
        if capacity > length:
            tree.add(sequence_id, capacity - length)
    return sequence_ids, offsets


def pack_documents(
    docs: DataFrame,
    packing: PackingConfig,
    phase: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document chunk.

    The chunks of a sequence are contiguous and ordered by offset. The output has only the id
    column, ``start`` (token offset in the document), ``length``, ``doc_tokens``, ``ids`` (32-bit
    little-endian token ids), ``sequence_id`` and ``offset``. Sequence ids are not consecutive and
    do not depend on input partitioning. To preserve curriculum order, pass a zero-based ``phase``
    for each row: sequences then never span phases, and their ids increase with the phase.

    Every token lands in exactly one chunk, regardless of text length. A null or empty text yields
    only the end-of-document token. Rows with null or duplicate ids are packed normally, and ties
    between equal-length chunks are broken by hash.
    """
    keyed_df = docs.select(
        col(text_column).alias("text"),
        col(id_column).cast("long").alias("id"),
        xxhash64(id_column, text_column).alias("lot"),
        zeroifnull(lit(phase).cast("long")).alias("phase"),
    )
    max_phase_rows, num_phases = (
        keyed_df.groupBy("phase").count().agg(F.max("count"), count("*")).first()
    )
    pools_per_phase = math.ceil((max_phase_rows or 1) / packing.pool_documents)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(min(pools_per_phase * num_phases, shuffle_partitions), 1)
    pooled_df = (
        keyed_df.withColumn(
            "pool", col("phase") * pools_per_phase + pmod("lot", lit(pools_per_phase))
        )
        .repartitionById(num_partitions, pmod("pool", lit(num_partitions)).cast("int"))
        .sortWithinPartitions("pool", "lot")
        .select("text", "id", "pool")
    )
    chunks_df = map_batches(
        pooled_df,
        partial(_pack_pools, packing),
        """id long, start long, length long, doc_tokens long, ids binary,
           sequence_id long, offset long""",
    )
    return chunks_df.withColumnRenamed("id", id_column)


def with_phases(
    docs: DataFrame, max_phase_rows: int, min_phases: int = 10
) -> DataFrame:
    """Add or replace ``phase``, splitting rows in order into equal-sized buckets.

    A phase has at most ``max_phase_rows`` rows. Small tables get about ``min_phases`` phases, since
    a single phase would lose the ordering. Rows read directly from Parquet are ordered by file name
    and row index, so the result does not depend on how a sorted table was split. Any other input is
    first materialized in its current order.
    """
    if not _is_parquet_scan(docs):
        docs = materialize_as_parquet(docs)
    metadata = docs.metadataColumn("_metadata")
    indexed_df = docs.select(
        pack_row(),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("index"),
    )
    row_counts = dict(indexed_df.groupBy("file").agg(F.max("index") + 1).collect())
    files = sorted(
        row_counts, key=partial(re.sub, r"\d+", lambda match: match[0].zfill(20))
    )
    *file_offsets, total_rows = arrays.counts_to_offsets(
        [row_counts[file] for file in files]
    ).tolist()
    phase_size = math.ceil(
        (total_rows or 1) / max(math.ceil(total_rows / max_phase_rows), min_phases, 1)
    )
    file_offsets_df = create_report_df(
        docs.sparkSession,
        [{"file": file, "start": start} for file, start in zip(files, file_offsets)],
        StructType.fromDDL("file string, start long"),
    )
    phase = expr(f"(start + index) div {phase_size}")
    return unpack_row(
        indexed_df.join(broadcast(file_offsets_df), "file"), {"phase": phase}
    )


def _is_parquet_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a Parquet scan that preserves the stored row order.

    Checking for ``_metadata`` is not enough, because it also resolves after a sort or join.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def _pack_pools(
    packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pack each pool in a partition into sequences.

    Full windows are emitted immediately, so a task buffers less than one window per document in
    the current pool.
    """
    for pool_id, pool_batches in iter_sorted_groups(batches, "pool"):
        next_sequence_id = pool_id << _SEQUENCE_BITS
        remainders = []
        for batch in pool_batches:
            for row_slice in iter_text_slices(batch["text"], _MAX_ENCODE_BATCH_BYTES):
                chunks = _split_into_windows(batch[row_slice], packing)
                is_full = chunks["length"].to_numpy() == packing.window
                remainders.append(chunks.filter(~is_full))
                window_idx = np.arange(is_full.sum())
                yield *chunks.filter(
                    is_full
                ).columns, next_sequence_id + window_idx, 0 * window_idx
                next_sequence_id += len(window_idx)

        chunks = pa.concat_batches(remainders)
        remainders.clear()
        sequence_ids, offsets = best_fit_decreasing(
            chunks["length"].to_numpy(), packing.window
        )
        order = np.lexsort((offsets, sequence_ids))
        for indices in np.array_split(
            order, 1 + chunks.nbytes // _MAX_ENCODE_BATCH_BYTES
        ):
            yield *chunks.take(indices).columns, next_sequence_id + sequence_ids[
                indices
            ], offsets[indices]


def _split_into_windows(
    batch: pa.RecordBatch, packing: PackingConfig
) -> pa.RecordBatch:
    token_ids, doc_offsets = encode(batch["text"], packing.tokenizer, packing.end_id)
    doc_tokens = np.diff(doc_offsets)
    chunk_counts = -(-doc_tokens // packing.window)
    doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    starts = arrays.concat_ranges(0, chunk_counts) * packing.window
    chunk_offsets = np.append(doc_offsets[doc_idx] + starts, len(token_ids))
    return pa.record_batch(
        {
            "id": batch["id"].take(doc_idx),
            "start": starts,
            "length": np.diff(chunk_offsets),
            "doc_tokens": doc_tokens[doc_idx],
            "ids": arrays.to_binary(token_ids.astype("<u4", copy=False), chunk_offsets),
        }
    )
