"""Find the connected components of a graph by iterative contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). Each iteration merges every node into the lowest-ranked node among itself and its
neighbours. Ranks are randomized per iteration, so the graph shrinks by a constant factor each time.
Even a long chain takes a logarithmic number of iterations, and no task needs to hold a large
component in memory.

Before each iteration, every task converts the edges in its partition into star graphs. This
preserves the components and eliminates most iterations. It also computes the final labels once the
remaining edges fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import (
    EDGES_PER_TASK,
    materialize,
    materialize_as_parquet,
    materialize_and_measure,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``component_labels`` with the ``size`` of each node's component."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(count("*").alias("size"))
    return lookup_join(labels, sizes, ["component"], "inner")


def component_labels(edges: DataFrame) -> DataFrame:
    """Label the connected components of an edge list with columns ``a`` and ``b``.

    Returns ``node`` and ``component`` (its smallest node) for every node connected to another.
    """
    edges_per_task = EDGES_PER_TASK.of(edges.sparkSession)
    leader_mappings = []
    while True:
        observation = Observation()
        non_loop_edges = (
            edges.filter("a != b")
            .select("a", "b")
            .observe(observation, count("*").alias("edges"))
        )
        materialized_edges = materialize_as_parquet(non_loop_edges)
        num_tasks = math.ceil(observation.get["edges"] / edges_per_task)
        if num_tasks <= 1:
            break
        stars = materialize_as_parquet(
            _build_local_stars(
                materialized_edges.coalesce(num_tasks),
                edges_per_task,
                len(leader_mappings),
            )
        )
        leader_mappings.append(materialize_and_measure(_select_leaders(stars)))
        edges = (
            _contract_edges(stars, leader_mappings[-1].join_side)
            .select("a", "b")
            .distinct()
        )
    stars = _build_local_stars(materialized_edges.coalesce(1), math.inf, seed=None)
    labels = materialize_as_parquet(stars.selectExpr("a AS node", "b AS component"))
    if not leader_mappings:
        return labels

    # Propagate labels in reverse, so each join is only as large as the graph at that iteration.
    while leader_mappings:
        leader_labels = labels.selectExpr("node AS leader", "component")
        labels = lookup_join(leader_mappings.pop().rows, leader_labels, ["leader"])
        labels = labels.selectExpr("node", "ifnull(component, leader) AS component")
    labels = materialize(labels.withColumnRenamed("component", "leader"))
    min_nodes = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return lookup_join(labels, min_nodes, ["leader"], "inner").drop("leader")


def _build_local_stars(
    edges: DataFrame, buffer_size: float, seed: int | None
) -> DataFrame:
    """Link each node ``a`` to ``b``, the locally reachable node with the lowest ``rank``.

    Each task buffers about ``buffer_size`` edges at a time. Without a seed, all ranks tie and the
    smallest node is chosen.
    """

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def build_stars(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        a, b, rank_a, rank_b = pa.Table.from_batches(buffer).columns
        endpoint_tables = (
            pa.table(columns, names=["node", "rank"])
            for columns in ([a, rank_a], [b, rank_b])
        )
        nodes = (
            pa.concat_tables(endpoint_tables)
            .group_by(["node", "rank"], False)
            .aggregate([])
        )
        node_ids, ranks = nodes.sort_by(
            [("rank", "ascending"), ("node", "ascending")]
        ).columns
        endpoints = np.array(
            [pc.index_in(endpoint, node_ids).to_numpy() for endpoint in (a, b)]
        )
        root = np.arange(len(node_ids))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        return pa.table(
            {"a": node_ids, "b": node_ids.take(root), "rank": ranks.take(root)}
        ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            if (num_edges := num_edges + len(batch)) >= buffer_size:
                yield from build_stars(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield from build_stars(buffer)

    rank_exprs = [
        "0L" if seed is None else f"xxhash64({seed}, {endpoint})" for endpoint in "ab"
    ]
    ranked_edges = edges.selectExpr(
        "a", "b", f"{rank_exprs[0]} AS rank", f"{rank_exprs[1]} AS rank_b"
    )
    return ranked_edges.mapInArrow(
        process_partition, ranked_edges.schema[:3].toNullable()
    )


def _select_leaders(stars: DataFrame) -> DataFrame:
    return stars.groupBy(col("a").alias("node")).agg(
        expr("min(struct(rank, b)).b AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        relabelled = lookup_join(
            edges, leaders.withColumnRenamed("node", endpoint), [endpoint], "inner"
        )
        edges = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
