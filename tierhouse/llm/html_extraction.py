"""Extract the main text of web pages with a conditional random field over their DOM trees.

Each node has one of three states: boilerplate, article wrapper or content. Unary potentials score
each state from the node's features, and pairwise potentials link its state to its parent's. One
upward and one downward pass of sum-product message passing give the exact marginals. Context
therefore matters: a one-word paragraph inside an article is kept, while a long reader comment is
dropped because of its enclosing section.

Both kinds of potential are fitted to labelled pages by maximum conditional likelihood.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tierhouse.llm import arrays
from tierhouse.llm.batches import (
    Columns,
    decode_texts,
    map_text_slices,
    with_text_columns,
)
from tierhouse.llm.fitting import bounded_sample, minimize
from tierhouse.llm.html_features import extract_node_features
from tierhouse.llm.html_tree import (
    NODE_KINDS,
    TEXT,
    DomForest,
    group_nodes_by_depth,
    collapse_whitespace,
)

BOILERPLATE, WRAPPER, CONTENT = range(STATES := 3)


@dataclass(frozen=True)
class Trees:
    """Model input: the tree structure and node features of a DOM forest."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        return group_nodes_by_depth(self.depth)


@dataclass(frozen=True)
class ContentModel:
    """Log potentials of the tree CRF.

    ``node_weights`` is indexed by (state, feature), and ``edge_weights`` by
    (child kind, parent state, child state).
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, trees: Trees) -> tuple[np.ndarray, np.ndarray, float]:
        """Return per-node marginals, P(state | parent state) and the log partition function."""
        beliefs = np.column_stack(
            [weights[trees.features].sum(axis=1) for weights in self.node_weights]
        )
        conditionals = np.exp(self.edge_weights)[trees.kind]
        for level in reversed(trees.levels):
            max_beliefs = beliefs[level].max(axis=1, keepdims=True)
            joint = conditionals[level] * np.exp(beliefs[level] - max_beliefs)[:, None]
            messages = np.einsum("npc->np", joint)
            conditionals[level] = joint / messages[:, :, None]
            for state, log_messages in enumerate((np.log(messages) + max_beliefs).T):
                np.add.at(beliefs[:, state], trees.parent[level], log_messages)

        is_root = trees.parent < 0
        log_partitions = np.logaddexp.reduce(beliefs[is_root], axis=1, keepdims=True)
        marginals = np.empty_like(beliefs)
        marginals[is_root] = np.exp(beliefs[is_root] - log_partitions)
        for level in trees.levels:
            parent_marginals = marginals[trees.parent[level]]
            marginals[level] = np.einsum(
                "np,npc->nc", parent_marginals, conditionals[level]
            )
        return marginals, conditionals, log_partitions.sum()


def fit_content_model(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    l2_penalty: float = 1.0,
    iterations: int = 100,
    html_column: str = "html",
    text_column: str = "text",
) -> ContentModel:
    """Fit the model on a sample of at most ``max_pages`` pages labelled with their main text.

    The label text has one block per line and is aligned with the page's blocks in order. Rows with
    a null in either column are dropped, and rows are not deduplicated. A model fitted on empty
    input classifies nothing as content.
    """
    input_df = labelled_df.select(
        col(html_column).alias("html"), col(text_column).alias("text")
    )
    sample_df = bounded_sample(input_df.dropna(), "html", max_pages)
    repartitioned_df = sample_df.repartition(
        labelled_df.sparkSession.sparkContext.defaultParallelism
    )
    pages = (
        map_text_slices(repartitioned_df, _label_nodes, "nodes binary")
        .toArrow()
        .sort_by("nodes")
    )

    empty_features, feature_count = extract_node_features(DomForest([]))
    values, offsets = arrays.from_binary(pages["nodes"].combine_chunks(), np.int32)
    nodes = values.reshape(-1, 4 + empty_features.shape[1]).astype(np.intp)
    states, parent_offsets, depth, kind = nodes[:, :4].T
    parent = np.where(depth > 0, np.arange(len(nodes)) - parent_offsets, -1)
    trees = Trees(parent, depth, kind, np.asfortranarray(nodes[:, 4:]))
    return _fit_max_likelihood(trees, states, feature_count, l2_penalty, iterations)


def extract_main_text(
    pages: DataFrame, model: ContentModel, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` and ``certainty`` columns, replacing existing columns with those names.

    ``text`` contains the blocks with a content probability above 0.5, one per line. ``certainty``
    is the mean probability of the predicted class over a page's blocks.

    Character references are decoded, and ASCII whitespace within a block is collapsed to one space.
    ``<br>`` ends a block. Scripts, styles, form controls and hidden elements are always excluded.
    Each page is parsed in full and independently, regardless of length or depth, so duplicates get
    the same result. A null page is treated as empty, and a page without blocks gets text '' and
    certainty 1.
    """
    output_schema = "text string, certainty double"
    return with_text_columns(
        pages, [html_column], partial(_extract_batch, model), output_schema
    )


def _extract_batch(model: ContentModel, pages: pa.Array) -> Columns:
    forest = DomForest(decode_texts(pages))
    trees = Trees(
        forest.parent, forest.depth, forest.kind, extract_node_features(forest)[0]
    )
    content_probs = model.marginals(trees)[0][:, CONTENT]
    is_block = forest.kind == TEXT
    is_content = (is_block & (content_probs > 0.5)).tolist()
    texts = [
        "\n".join(itertools.compress(forest.texts[start:stop], is_content[start:stop]))
        for start, stop in itertools.pairwise(forest.offsets)
    ]
    expected_errors = arrays.segment_sums(
        np.minimum(content_probs, 1 - content_probs) * is_block, forest.offsets, float
    )
    return texts, 1 - expected_errors / np.maximum(
        arrays.segment_sums(is_block, forest.offsets), 1
    )


def _label_nodes(pages: pa.Array, main_texts: pa.Array) -> Columns:
    """Encode each page as a matrix of node rows: (state, parent offset, depth, kind, features)."""
    forest = DomForest(decode_texts(pages))
    is_content = np.zeros(len(forest.kind), bool)
    for (start, stop), main_text in zip(
        itertools.pairwise(forest.offsets), decode_texts(main_texts)
    ):
        blocks = start + np.flatnonzero(forest.kind[start:stop] == TEXT)
        lines = [collapse_whitespace(line) for line in main_text.split("\n")]
        matcher = SequenceMatcher(
            None, [forest.texts[block] for block in blocks], lines
        )
        for match_start, _, match_length in matcher.get_matching_blocks():
            is_content[blocks[match_start : match_start + match_length]] = True

    # The article is the smallest element containing all content blocks. Its ancestors are wrappers.
    content_counts = forest.summed_up(is_content)
    has_all_content = (
        content_counts == content_counts[forest.offsets[forest.page]]
    ) & (content_counts > 0)
    states = np.where(content_counts > 0, CONTENT, BOILERPLATE)
    states[
        forest.parent[has_all_content & (forest.depth > 0) & (forest.kind != TEXT)]
    ] = WRAPPER

    parent_offsets = np.where(
        forest.depth > 0, np.arange(len(states)) - forest.parent, 0
    )
    columns = [
        states,
        parent_offsets,
        forest.depth,
        forest.kind,
        extract_node_features(forest)[0],
    ]
    nodes = np.column_stack(columns).astype(np.int32)
    return [arrays.to_binary(nodes.ravel(), forest.offsets * nodes.shape[1])]


def _fit_max_likelihood(
    trees: Trees,
    states: np.ndarray,
    feature_count: int,
    l2_penalty: float,
    iterations: int,
) -> ContentModel:
    children = np.flatnonzero(trees.parent >= 0)
    edge_indices = (
        trees.kind[children, None] * STATES**2 + np.arange(STATES**2)
    ).ravel()

    def build_model(weights: np.ndarray) -> ContentModel:
        node_weights, edge_weights = np.split(weights, [STATES * feature_count])
        return ContentModel(
            node_weights.reshape(STATES, -1), edge_weights.reshape(-1, STATES, STATES)
        )

    def compute_expected_counts(
        marginals: np.ndarray, conditionals: np.ndarray
    ) -> np.ndarray:
        """Return the expected feature count for each node and edge weight."""
        node_counts = [
            sum(
                np.bincount(column, state_probs, feature_count)
                for column in trees.features.T
            )
            for state_probs in marginals.T.copy()
        ]
        edge_marginals = (
            marginals[trees.parent[children], :, None] * conditionals[children]
        )
        edge_counts = np.bincount(
            edge_indices, edge_marginals.ravel(), len(NODE_KINDS) * STATES**2
        )
        return np.concatenate([*node_counts, edge_counts])

    one_hot_states = np.eye(STATES)[states]
    observed_counts = compute_expected_counts(one_hot_states, one_hot_states[:, None])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, conditionals, log_partition = build_model(weights).marginals(trees)
        loss = (
            log_partition
            - weights @ observed_counts
            + l2_penalty * weights @ weights / 2
        )
        return (
            loss,
            compute_expected_counts(marginals, conditionals)
            - observed_counts
            + l2_penalty * weights,
        )

    return build_model(
        minimize(compute_loss_and_gradient, np.zeros(len(observed_counts)), iterations)
    )
