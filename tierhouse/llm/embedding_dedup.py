"""Cluster near-duplicate vectors with Euclidean p-stable LSH (Datar et al., 2004).

Unit vectors with high cosine similarity are close in Euclidean distance. Each hash table quantizes
their random Gaussian projections, so nearby vectors often share a bucket. Candidate pairs in a
bucket are verified by exact cosine similarity and counted only in the first table they collide in.

A large cluster of duplicates would create a hot bucket in every table. To avoid this, vectors
within half the threshold angle of a pivot are first assigned to a *pivot cluster*. All its members
are guaranteed to be linked to each other, so they need no pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    expr,
    posexplode,
    zeroifnull,
)

from tierhouse.llm import arrays
from tierhouse.llm.batches import Columns, map_batches, map_groups
from tierhouse.llm.tiles import (
    assign_tiles,
    get_tile_pairs,
    plan_buckets,
    find_component_roots,
)
from tierhouse.operators.components import component_labels
from tierhouse.operators.keyed import latest_per_key, lookup_join
from tierhouse.runtime import materialize_as_parquet

# Bucket width as a multiple of the maximum distance between linked vectors.
_RELATIVE_BUCKET_WIDTH = 4
_MIN_PROJECTIONS = 4
# Limit the number of hash tables searched per pass to bound the shuffle size.
_TABLES_PER_PASS = 32
_VECTORS_PER_PRODUCT = 512
# Integers of this magnitude sum exactly, so a vector gets the same buckets in every batch.
_QUANTIZATION_SCALE = 1 << 18
_BALL_MARGIN = 1e-9


@dataclass(frozen=True)
class LshTables:
    """A set of ``tables`` LSH tables, each keyed by ``projections`` quantized projections."""

    tables: int
    projections: int
    width: float
    seed: int

    @classmethod
    def for_recall(
        cls, cosine: float, recall: float, num_buckets: float, seed: int
    ) -> LshTables:
        """Choose parameters that spread unrelated vectors over ``num_buckets`` and meet ``recall``."""
        max_distance = math.sqrt(2 - 2 * cosine)
        width = _RELATIVE_BUCKET_WIDTH * max_distance
        unrelated_collision_prob = _collision_probability(width / math.sqrt(2))
        required_projections = math.log(max(num_buckets, 1)) / -math.log(
            unrelated_collision_prob
        )
        projections = max(math.ceil(required_projections), _MIN_PROJECTIONS)
        table_recall = _collision_probability(_RELATIVE_BUCKET_WIDTH) ** projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
            projections,
            width,
            seed,
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table, salted with the vector dimension."""
        directions, shifts = _random_projections(self, vectors.shape[1])
        quantized = np.rint(vectors / _norms(vectors)[:, None] * _QUANTIZATION_SCALE)
        bins = np.floor(
            quantized @ directions / (_QUANTIZATION_SCALE**2 * self.width) + shifts
        ).astype(np.int64)
        salts = arrays.hash64(np.arange(bins.shape[1]) + (vectors.shape[1] << 32))
        hashes = arrays.hash64(bins.view(np.uint64) + salts)
        return (
            hashes.reshape(-1, self.tables, self.projections).sum(axis=2).view(np.int64)
        )


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.999,
    slice_vectors: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return only the id, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``cosine``. A
    pair exactly at the threshold is found with probability ``recall`` regardless of input size, and
    closer pairs with higher probability. ``n_links`` counts a vector's direct links,
    ``component_id`` is the smallest id in its connected component, and ``kept`` flags the vector
    with that id. Each task compares two blocks of about ``slice_vectors`` vectors.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows with the same id are treated as one vector, the
    greatest valid one. Rows with a null id are never linked; they are kept with a null component.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("The cosine and the recall must lie strictly between 0 and 1")
    nodes_df = vectors_df.select(
        col(id_column).cast("long").alias("node"), col(vector_column).alias("vector")
    )
    valid_df = nodes_df.filter("""node IS NOT NULL AND exists(vector, x -> x != 0)
           AND forall(vector, x -> abs(double(x)) < double('inf'))""")
    # Comparisons are much cheaper than shuffles, so target a bucket size of half a slice.
    hashing = LshTables.for_recall(
        cosine, recall, 2 * nodes_df.count() / slice_vectors, seed
    )
    hashed_df = materialize_as_parquet(
        map_batches(
            latest_per_key(valid_df, ["node"], ["vector"]),
            partial(_assign_buckets, hashing),
            f"node long, vector {nodes_df.dtypes[1][1]}, buckets array<long>",
        )
    )
    clusters_df = materialize_as_parquet(
        _assign_pivots(hashed_df, cosine, slice_vectors)
    )
    lsh_links_df = reduce(
        DataFrame.union,
        _find_similarity_links(hashed_df, clusters_df, hashing, cosine, slice_vectors),
    )

    cluster_degrees_df = clusters_df.groupBy("pivot").agg(
        (count("*") - 1).alias("links")
    )
    cluster_links_df = lookup_join(
        clusters_df, cluster_degrees_df, ["pivot"], "inner"
    ).select("node", "links", "pivot")
    links_df = lsh_links_df.union(cluster_links_df)
    link_counts_df = links_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = component_labels(links_df.selectExpr("node AS a", "root AS b"))
    labeled_df = lookup_join(
        nodes_df.select("node"), link_counts_df.join(components_df, "node"), ["node"]
    )
    component_id = coalesce("component", "node")
    return labeled_df.select(
        col("node").alias(id_column),
        zeroifnull("links").alias("n_links"),
        component_id.alias("component_id"),
        equal_null("node", component_id).alias("kept"),
    )


def _assign_pivots(
    hashed_df: DataFrame, cosine: float, slice_vectors: int
) -> DataFrame:
    """Assign a ``pivot`` to each ``node`` that is close to the pivot of one of its hot buckets.

    Buckets and nodes both pick the pivot with the smallest hash, so duplicates share a pivot.
    """
    entries_df = hashed_df.select("node", explode("buckets").alias("bucket"))
    pivots_df = entries_df.groupBy("bucket").agg(
        count("*").alias("size"), expr("min_by(node, xxhash64(node)) AS pivot")
    )
    candidates_df = lookup_join(
        entries_df, pivots_df.filter(col("size") > slice_vectors), ["bucket"], "inner"
    )
    candidates_df = candidates_df.select("node", "pivot").distinct()
    pivot_vectors_df = hashed_df.selectExpr("node AS pivot", "vector AS centre")
    pairs_df = lookup_join(
        candidates_df.join(hashed_df.drop("buckets"), "node"),
        pivot_vectors_df,
        ["pivot"],
        "inner",
    )
    matches_df = map_batches(
        pairs_df.filter("size(vector) = size(centre)"),
        partial(_check_centre_similarity, math.sqrt((1 + cosine) / 2) + _BALL_MARGIN),
        "node long, pivot long",
    )
    return matches_df.groupBy("node").agg(
        expr("min_by(pivot, xxhash64(pivot)) AS pivot")
    )


def _find_similarity_links(
    hashed_df: DataFrame,
    clusters_df: DataFrame,
    hashing: LshTables,
    cosine: float,
    slice_vectors: int,
) -> Iterator[DataFrame]:
    """Yield, per pass of hash tables, the ``links`` count and ``root`` of each ``node`` per tile."""
    grouped_df = hashed_df.join(clusters_df, "node", "left").withColumn(
        "group", coalesce("pivot", "node")
    )
    for first_table in range(0, hashing.tables, _TABLES_PER_PASS):
        exploded_buckets = posexplode(
            F.slice("buckets", first_table + 1, _TABLES_PER_PASS)
        )
        entries_df = grouped_df.select("node", "group", exploded_buckets).selectExpr(
            "node",
            "group",
            "1 AS load",
            f"{first_table} + pos AS table",
            "col AS bucket",
        )
        tiles_df = assign_tiles(plan_buckets(entries_df, slice_vectors))
        yield materialize_as_parquet(
            map_groups(
                tiles_df.join(hashed_df.drop("buckets"), "node"),
                "tile",
                partial(_compare_tile, hashing, cosine),
                "node long, links long, root long",
            )
        )


def _assign_buckets(
    hashing: LshTables, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _split_by_dimension(batches):
        yield *batch.columns, arrays.rows_to_lists(
            hashing.keys(_to_scaled_matrix(batch["vector"]))
        )


def _check_centre_similarity(
    cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in _split_by_dimension(batches):
        vectors = _to_scaled_matrix(batch["vector"])
        pivot_vectors = _to_scaled_matrix(batch["centre"])
        similarities = (vectors * pivot_vectors).sum(axis=1) / (
            _norms(vectors) * _norms(pivot_vectors)
        )
        yield batch.select(["node", "pivot"]).filter(similarities >= cosine).columns


def _compare_tile(hashing: LshTables, cosine: float, tile: pa.RecordBatch) -> Columns:
    left, right, is_candidate = get_tile_pairs(tile)
    vectors = _to_scaled_matrix(tile["vector"])
    norms = _norms(vectors)
    similarities = vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
    src, dst = np.nonzero(is_candidate & (similarities >= cosine))
    row_indices, endpoints = np.unique(
        np.append(left[src], right[dst]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)

    for earlier_keys in hashing.keys(vectors[row_indices]).T[
        : tile["table"][0].as_py()
    ]:
        is_new = earlier_keys[src] != earlier_keys[dst]
        src, dst = src[is_new], dst[is_new]
    degrees = np.bincount(np.append(src, dst), minlength=len(row_indices))
    nodes = tile["node"].to_numpy()[row_indices]
    return (
        nodes[degrees > 0],
        degrees[degrees > 0],
        nodes[find_component_roots(len(row_indices), src, dst)][degrees > 0],
    )


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for length in np.unique(lengths):
            same_length_batch = batch.filter(lengths == length)
            for start in range(0, len(same_length_batch), _VECTORS_PER_PRODUCT):
                yield same_length_batch.slice(start, _VECTORS_PER_PRODUCT)


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64, each scaled exactly by a power of two to keep squares finite."""
    matrix = arrays.lists_to_rows(vectors, len(vectors[0])).astype(np.float64)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


@lru_cache(maxsize=4)
def _random_projections(
    hashing: LshTables, length: int
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([hashing.seed, length])
    num_projections = hashing.tables * hashing.projections
    return np.rint(
        rng.standard_normal((length, num_projections)) * _QUANTIZATION_SCALE
    ), rng.random(num_projections)


def _collision_probability(ratio: float) -> float:
    """Return one projection's collision probability for a bucket width to distance ``ratio``."""
    tail = math.sqrt(2 / math.pi) * -math.expm1(-(ratio**2) / 2) / ratio
    return math.erf(ratio / math.sqrt(2)) - tail
