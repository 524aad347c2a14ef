"""Group near-duplicate documents using MinHash LSH with tensored banding.

Standard banding needs separate minhashes for every hash table. Here each document gets two small
sets of half keys, and each (left, right) pair forms the key of one table (Andoni and Indyk, 2006).
By default, 96 minhashes cover 256 tables of six hashes each, which would otherwise require 1,536.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Discard half keys unique to one document. They cannot collide, so this prunes most of a corpus.
3. Compare each remaining document with two leaders from its buckets. This merges large duplicate
   groups in time linear in their size.
4. Prune documents with too many unique shingles to reach the similarity threshold. This removes
   those that collide only because of a shared passage or template, however many there are.
5. Screen all remaining cross-group collisions by signature, then verify the candidates.

Every edge is verified on the full shingle sets. Tasks return a spanning forest, never all pairs.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    coalesce,
    col,
    collect_set,
    equal_null,
    explode,
    expr,
    lit,
    sequence,
    xxhash64,
)

from tierhouse.llm import arrays
from tierhouse.llm.batches import Columns, map_groups, map_text_slices
from tierhouse.llm.rows import pack_row, unpack_row
from tierhouse.llm.tiles import (
    PLAN_COLUMNS,
    assign_tiles,
    get_tile_pairs,
    plan_buckets,
    find_component_roots,
)
from tierhouse.llm.words import TokenizedTexts
from tierhouse.operators.components import component_labels
from tierhouse.operators.keyed import latest_per_key, lookup_join
from tierhouse.runtime import (
    BROADCAST_BYTES,
    materialize_as_parquet,
    materialize_and_measure,
)

# When sizing slices, this many shingles count as one additional document.
_SHINGLES_PER_LOAD_UNIT = 2048
_SHINGLES_PER_MATMUL = 4096
# Screening accepts signature pairs up to this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 4
_ANY_HALF = -1
_BYTES_PER_NODE = 16


@dataclass(frozen=True)
class LshConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. The left and right sides each have ``halves`` keys of ``half_hashes``
    minhashes. The defaults miss one pair in 2,500 at exactly 75 percent and one in 40,000 at 80.
    ``slice_documents`` limits how many documents a task holds at once, not how many are compared.
    """

    shingle_words: int = 5
    percent: int = 75
    halves: int = 16
    half_hashes: int = 3
    slice_documents: int = 256

    @property
    def minhashes(self) -> int:
        return 2 * self.halves * self.half_hashes

    def half_key(self, index: Column) -> Column:
        """Return the half key at ``index`` in the ``signature`` column. Left keys come first."""
        width = 2 * self.half_hashes
        return xxhash64(index, col("signature").substr(index * width + 1, lit(width)))


def near_duplicate_groups(
    docs: DataFrame,
    banding: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only the id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component; ``kept`` flags that document.
    Texts are ASCII-lowercased and never truncated. A text shorter than one shingle is treated as a
    single shingle. Null and empty texts have no shingles and never match.
    Rows that share an id are treated as one document, which can match on any of its texts. Rows
    with a null id never match; they are kept and have a null component.
    """
    texts = docs.select(
        col(text_column).alias("text"), col(id_column).cast("long").alias("id")
    )
    signatures = materialize_as_parquet(
        map_text_slices(
            texts,
            partial(_compute_signatures, banding),
            "id long, n_shingles long, fingerprint binary, signature binary",
        )
    )
    components = component_labels(_find_duplicate_edges(texts, signatures, banding))
    labelled = lookup_join(
        signatures, components.selectExpr("node AS id", "component"), ["id"]
    )
    component = coalesce("component", "id")
    return labelled.select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        equal_null("id", component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    banding: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns.

    Rows that share an id are deduplicated to the one whose text sorts last. All rows with a null id
    are kept.
    """
    groups = near_duplicate_groups(docs, banding, id_column, text_column)
    id_counts = groups.groupBy(col(id_column).alias("id"), "kept").count()
    duplicate_ids = materialize_and_measure(
        id_counts.filter("id IS NOT NULL AND (count > 1 OR NOT kept)").drop("count"),
        counting=col("kept"),
        unjoined=["kept"],
    )
    keyed = docs.select(pack_row(), col(id_column).cast("long").alias("id"))
    deduped = keyed.join(duplicate_ids.join_side, "id", "left_anti")
    if duplicate_ids.count:
        repeated_id_rows = keyed.join(
            duplicate_ids.rows.filter("kept"), "id", "left_semi"
        )
        with_sort_key = repeated_id_rows.withColumn("text", col("row")[text_column])
        deduped = deduped.unionByName(
            latest_per_key(with_sort_key, ["id"], ["text"]).drop("text")
        )
    return unpack_row(deduped, {})


def _find_duplicate_edges(
    texts: DataFrame, signatures: DataFrame, banding: LshConfig
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the full match graph."""
    eligible = signatures.filter("id IS NOT NULL AND n_shingles > 0")
    representatives = materialize_as_parquet(
        eligible.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("id").alias("node"), expr("count(*) > 1 AS is_copied")
        )
    )
    duplicated = representatives.filter("is_copied").select("fingerprint", "node")
    exact_edges = eligible.join(duplicated, "fingerprint").select("id", "node")

    load = expr(f"1 + n_shingles DIV {_SHINGLES_PER_LOAD_UNIT} AS load")
    nodes = representatives.select(
        "node", col("node").alias("group"), "n_shingles", load, "signature"
    )
    candidates = _filter_by_shared_half_keys(nodes, banding)
    sets = map_text_slices(
        _filter_by_nodes(texts.withColumnRenamed("id", "node"), candidates)
        .select("text", "node")
        .distinct(),
        lambda text, node: (node, arrays.to_binary(*_shingle_sets(text, banding))),
        "node long, shingles binary",
    )
    return _find_candidate_edges(
        candidates, materialize_as_parquet(sets), banding
    ).union(exact_edges)


def _find_candidate_edges(
    candidates: DataFrame, sets: DataFrame, banding: LshConfig
) -> DataFrame:
    def verify_tiles(tiles: DataFrame) -> DataFrame:
        with_shingles = lookup_join(tiles, sets, ["node"], "inner")
        return map_groups(
            with_shingles,
            "tile",
            partial(_verify_candidates, banding),
            "a long, b long",
        )

    groups = component_labels(verify_tiles(_build_leader_tiles(candidates, banding)))
    grouped = candidates.join(groups, "node", "left").selectExpr(
        "node", "ifnull(component, node) AS group", "load", "signature"
    )
    remaining = _filter_by_shared_half_keys(grouped, banding)
    remaining = remaining.join(
        _filter_by_min_overlap(_filter_by_nodes(sets, remaining), banding),
        "node",
        "left_semi",
    )
    collisions = _build_collision_tiles(remaining, banding)
    screened = map_groups(
        collisions, "tile", partial(_screen_candidates, banding), "tile long, node long"
    )
    return verify_tiles(screened).union(groups)


def _filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semi-join ``df`` to materialized ``nodes``, shuffling only if they cannot be broadcast."""
    can_broadcast = _BYTES_PER_NODE * nodes.count() <= BROADCAST_BYTES.of(
        nodes.sparkSession
    )
    return df.join(
        nodes.select("node").hint("broadcast" if can_broadcast else "merge"),
        "node",
        "semi",
    )


def _filter_by_shared_half_keys(nodes: DataFrame, banding: LshConfig) -> DataFrame:
    """Keep nodes that share half keys with other groups on both sides (``lefts``, ``rights``)."""
    key_indices = explode(sequence(lit(0), lit(2 * banding.halves - 1))).alias("number")
    half_keys = nodes.select("*", key_indices).select(
        "node", "group", "number", banding.half_key(col("number")).alias("half")
    )
    key_flags = half_keys.groupBy("half").agg(expr("min(group) < max(group) AS shared"))
    by_node = lookup_join(
        half_keys, key_flags.filter("shared"), ["half"], "left_semi"
    ).groupBy("node")
    shared_keys = by_node.agg(collect_set("number").alias("numbers")).selectExpr(
        "node",
        f"filter(numbers, number -> number < {banding.halves}) AS lefts",
        f"filter(numbers, number -> number >= {banding.halves}) AS rights",
    )
    candidates = shared_keys.filter("size(lefts) > 0 AND size(rights) > 0")
    return materialize_as_parquet(nodes.join(candidates, "node").distinct())


def _filter_by_min_overlap(sets: DataFrame, banding: LshConfig) -> DataFrame:
    """Keep nodes whose overlap with the union of all other sets is large enough for a match."""
    shingle_owners = map_text_slices(
        sets.select("shingles", "node"), _find_shingle_owners, "shingle long, node long"
    )
    sole_owners = shingle_owners.groupBy("shingle").agg(
        expr("if(count(*) = 1, max(node), NULL) AS node")
    )
    sizes = sets.selectExpr("node", "length(shingles) DIV 8 AS size")
    # Always keep ids with multiple texts: their pooled counts say nothing about any single text.
    overlap_condition = f"count(size) > 1 OR 100 * count(shingle) <= {100 - banding.percent} * sum(size)"
    by_node = (
        sole_owners.dropna()
        .unionByName(sizes, allowMissingColumns=True)
        .groupBy("node")
    )
    return by_node.agg(expr(overlap_condition).alias("enough")).filter("enough")


def _build_leader_tiles(candidates: DataFrame, banding: LshConfig) -> DataFrame:
    """Assign each node to one tile with two leaders from its buckets in the diagonal tables.

    One leader is the shortest document, which connects documents that extend the same base text.
    The other is chosen at random, so it is likely to belong to the largest nearby duplicate group.
    """
    left = col("left")
    right = col("left") + banding.halves
    bucket = xxhash64(banding.half_key(left), banding.half_key(right)).alias("bucket")
    entries = (
        candidates.withColumn("left", explode("lefts"))
        .filter(array_contains("rights", right))
        .select("node", "n_shingles", "load", bucket)
    )
    bucket_leaders = entries.groupBy("bucket").agg(
        expr("min(struct(n_shingles, node)) AS shortest"),
        expr("min(struct(xxhash64(node), node)) AS drawn"),
        # Only the leaders are replicated to each slice, so these slices can be small.
        ceil(4 * F.sum("load") / banding.slice_documents).alias("slices"),
    )
    node_leaders = (
        lookup_join(entries, bucket_leaders, ["bucket"], "inner")
        .groupBy("node")
        .agg(
            expr(
                "array_distinct(array(min(shortest).node, min(drawn).node)) AS leaders"
            ),
            F.max("slices").alias("slices"),
        )
    )
    assignments = node_leaders.filter("leaders != array(node)").selectExpr(
        "xxhash64(leaders, pmod(xxhash64(node), slices)) AS tile",
        "explode(array_append(leaders, node)) AS node",
    )
    return assignments.distinct()


def _build_collision_tiles(nodes: DataFrame, banding: LshConfig) -> DataFrame:
    """Build tiles that co-locate every pair of nodes from different groups sharing a table key.

    Tables with the same left half key share tiles, as long as that replicates a node fewer times
    than shuffling it once per right half key would.
    """
    by_left = nodes.withColumn("left", explode("lefts")).drop("lefts")
    by_left = by_left.withColumn("bucket", banding.half_key(col("left")))
    bucket_plan = materialize_as_parquet(plan_buckets(by_left, banding.slice_documents))
    is_oversized = col("rest_slices") > banding.halves // 2
    small_buckets = bucket_plan.filter(~is_oversized).withColumn(
        "right", lit(_ANY_HALF)
    )
    by_table = (
        bucket_plan.filter(is_oversized)
        .withColumn("right", explode("rights"))
        .withColumn("bucket", xxhash64("bucket", banding.half_key(col("right"))))
        .drop("rights", *PLAN_COLUMNS)
    )
    split_buckets = plan_buckets(by_table, banding.slice_documents)
    return assign_tiles(small_buckets.drop("rights").unionByName(split_buckets))


def _shingle_sets(texts: pa.Array, banding: LshConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text, as values and offsets."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    starts, hashes = words.ngrams(banding.shingle_words)
    short_idx = np.flatnonzero(
        (words.counts > 0) & (words.counts < banding.shingle_words)
    )
    short_hashes = arrays.sequence_hashes(
        words.hashes, words.offsets[short_idx], words.counts[short_idx]
    )
    insert_idx = np.searchsorted(starts, words.offsets[short_idx])
    hashes = np.insert(hashes, insert_idx, short_hashes)
    text_idx = np.insert(words.text_of[starts], insert_idx, short_idx)

    for start, stop in itertools.pairwise(arrays.run_offsets(text_idx)):
        hashes[start:stop].sort()
    is_distinct = np.ones(len(hashes), bool)
    is_distinct[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return hashes[is_distinct], np.searchsorted(
        text_idx[is_distinct], np.arange(len(texts) + 1)
    )


def _compute_signatures(banding: LshConfig, texts: pa.Array, ids: pa.Array) -> Columns:
    """Compute each shingle set's size, 128-bit fingerprint and minhashes (low 16 bits only)."""
    shingles, offsets = _shingle_sets(texts, banding)
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    shingles32 = shingles.astype(np.uint32)
    multipliers = arrays.hash64(np.arange(banding.minhashes)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.zeros((len(texts), banding.minhashes), np.uint16)
    for i, multiplier in enumerate(multipliers):
        signatures[non_empty, i] = np.minimum.reduceat(
            shingles32 * multiplier, offsets[non_empty]
        )
    sums = [
        arrays.segment_sums(hashes, offsets, np.uint64)
        for hashes in (shingles, arrays.hash64(shingles))
    ]
    fingerprints = arrays.rows_to_binary(np.column_stack(sums))
    return ids, sizes, fingerprints, arrays.rows_to_binary(signatures)


def _find_shingle_owners(sets: pa.Array, nodes: pa.Array) -> Columns:
    """Return each distinct shingle with its node, or with null if it occurs in multiple sets."""
    shingles, offsets = arrays.from_binary(sets, np.int64)
    sort_idx = np.argsort(shingles)
    runs = arrays.run_offsets(shingles[sort_idx])
    first_idx = sort_idx[runs[:-1]]
    owners = nodes.to_numpy()[arrays.offsets_to_segment_ids(offsets)[first_idx]]
    return shingles[first_idx], pa.array(owners, mask=np.diff(runs) > 1)


def _screen_candidates(banding: LshConfig, tile: pa.RecordBatch) -> Columns:
    """Return the nodes in a tile whose signatures indicate a possible match.

    Each pair is considered only in the first table where it collides.
    """
    left, right, pair_mask = get_tile_pairs(tile)
    signatures = arrays.from_binary(tile["signature"], np.uint16)[0].reshape(
        len(tile), -1
    )
    hash_matches = signatures[left, None] == signatures[right]
    expected = banding.minhashes * banding.percent / 100
    min_matches = expected - _SCREEN_DEVIATIONS * math.sqrt(
        expected * (1 - banding.percent / 100)
    )
    left_idx, right_idx = np.nonzero(
        pair_mask & (hash_matches.sum(axis=2, dtype=np.uint16) >= min_matches)
    )

    by_half = hash_matches[left_idx, right_idx].reshape(
        -1, 2, banding.halves, banding.half_hashes
    )
    key_matches = np.logical_and.reduce(list(np.moveaxis(by_half, 3, 0)))
    is_first_table = key_matches[:, 1].any(axis=1) & (
        key_matches[:, 0].argmax(axis=1) == tile["left"][0].as_py()
    )
    if (right_half := tile["right"][0].as_py()) != _ANY_HALF:
        is_first_table &= (
            key_matches[:, 1].argmax(axis=1) + banding.halves == right_half
        )
    is_candidate = np.zeros(len(tile), bool)
    is_candidate[left[left_idx[is_first_table]]] = is_candidate[
        right[right_idx[is_first_table]]
    ] = True
    return tile["tile"].to_numpy()[is_candidate], tile["node"].to_numpy()[is_candidate]


def _verify_candidates(banding: LshConfig, tile: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the matches within a tile, using exact Jaccard similarity."""
    shingles, offsets = arrays.from_binary(tile["shingles"], np.uint64)
    sizes = np.diff(offsets)
    intersections = _intersection_sizes(shingles, offsets)
    is_match = 100 * intersections >= banding.percent * (
        sizes[:, None] + sizes - intersections
    )
    nodes = tile["node"].to_numpy()
    roots = nodes[
        find_component_roots(len(nodes), *np.nonzero(is_match & (intersections > 0)))
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of the shared-shingle incidence matrix."""
    sort_idx = np.argsort(shingles)
    runs = arrays.run_offsets(shingles[sort_idx])
    doc_freqs = np.diff(runs)
    starts = runs[:-1][doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    set_idx = arrays.offsets_to_segment_ids(offsets)
    intersections = np.zeros((len(offsets) - 1,) * 2, np.int64)
    for block_start in range(0, len(starts), _SHINGLES_PER_MATMUL):
        block = slice(block_start, block_start + _SHINGLES_PER_MATMUL)
        rows = set_idx[sort_idx[arrays.concat_ranges(starts[block], doc_freqs[block])]]
        incidence = np.zeros((len(intersections), len(doc_freqs[block])), np.float32)
        incidence[
            rows,
            arrays.offsets_to_segment_ids(arrays.counts_to_offsets(doc_freqs[block])),
        ] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
