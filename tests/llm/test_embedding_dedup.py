import math

import numpy as np
import pytest

from tests import brute_force
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, create_df
from tierhouse.llm import queries
from tierhouse.llm.embedding_dedup import LshTables, find_near_duplicate_vectors


def table(spark, vectors, ids=None):
    rows = [
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in zip(ids or range(len(vectors)), vectors)
    ]
    return create_df(spark, rows, "vec_id long, embedding array<double>").coalesce(3)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


@pytest.mark.parametrize("slice_vectors", [512, 24])
def test_link_counts_and_components_match_brute_force(spark, slice_vectors):
    rng = np.random.default_rng(1)
    clusters = [
        rng.standard_normal(16) + noise * rng.standard_normal((size, 16))
        for size, noise in [(60, 0), (90, 0.02), (70, 0.2), (50, 0.4), (100, 9)]
    ]
    vectors = rng.permutation(np.vstack(clusters)) * rng.uniform(0.1, 9, (370, 1))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        370, dtype=bool
    )
    components = brute_force.components(np.argwhere(adjacency).tolist())
    component_ids = {i: i for i in range(370)} | {
        row["node"]: row["component"] for row in components
    }
    expected = [
        {
            "vec_id": i,
            "n_links": n_links,
            "component_id": component_ids[i],
            "kept": component_ids[i] == i,
        }
        for i, n_links in enumerate(adjacency.sum(axis=1).tolist())
    ]
    options = {"recall": 1 - 1e-7, "slice_vectors": slice_vectors}
    assert_same_rows(
        find_near_duplicate_vectors(table(spark, vectors), **options), expected
    )


@pytest.mark.parametrize("buckets", [1, 1000, 100_000])
def test_lsh_recall_at_threshold_holds_for_any_bucket_count(buckets):
    anchors, unrelated = l2_normalize(
        np.random.default_rng(2).standard_normal((2, 3000, 64))
    )
    orthogonal = l2_normalize(
        unrelated - anchors * (anchors * unrelated).sum(axis=1, keepdims=True)
    )
    lsh = LshTables.for_recall(0.9, 0.99, buckets, seed=0)
    neighbors = 0.9 * anchors + math.sqrt(1 - 0.9**2) * orthogonal
    assert (lsh.keys(anchors) == lsh.keys(neighbors)).any(axis=1).mean() > 0.975
    assert (lsh.keys(anchors) == lsh.keys(unrelated)).mean() < 2 / buckets


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    cases = [
        (1, [1, 0, 0, 0], 2, 1),
        (1, [1, 0, 0, 0], 2, 1),
        (2, [9, 3, 3, 1], 2, 1),
        (3, [2.0**1000, 0, 0, 0], 2, 1),
        (4, [9, -3, -3, -1.001], 0, 4),
        (5, [1, 0, 0], 0, 5),
        (None, [1, 0, 0, 0], 0, None),
    ]
    invalid_vectors = 2 * [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    cases += [
        (vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    ids, vectors, *_ = zip(*cases)
    expected = [
        {
            "vec_id": vec_id,
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id == vec_id,
        }
        for vec_id, _, n_links, component_id in cases
    ]
    vectors_df = with_clashing_columns(table(spark, vectors, ids))
    assert_same_rows(find_near_duplicate_vectors(vectors_df), expected)
    assert find_near_duplicate_vectors(table(spark, [])).count() == 0


def test_unrelated_vectors_are_all_kept(spark, data_root):
    result = queries.embedding_duplicates(spark, str(data_root / "sf0.001"))
    assert result.groupBy("kept", "n_links").count().collect() == [(True, 0, 500)]
