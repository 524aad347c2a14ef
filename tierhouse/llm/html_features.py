"""Categorical features describing each DOM node's markup, text and position in the page.

All features are language-independent.
"""

from __future__ import annotations

import math

import numpy as np

from tierhouse.llm import arrays
from tierhouse.llm.html_cues import CueSource, Cue
from tierhouse.llm.html_tree import NODE_KIND_IDS, NODE_KINDS, TEXT, DomForest

# A categorical variable, as (per-node values, cardinality).
Category = tuple[np.ndarray, int]
FeatureCross = list[Category]

_CONTENT_CONTAINERS = [NODE_KIND_IDS["article"], NODE_KIND_IDS["main"]]
_HEADINGS = [NODE_KIND_IDS[f"h{level}"] for level in range(1, 7)] + [
    NODE_KIND_IDS["summary"]
]
_PROSE = [NODE_KIND_IDS[name] for name in ("p", "pre", "blockquote")]
_ITEMS = [NODE_KIND_IDS[name] for name in "ul ol li dl dt dd table tr td th".split()]
_SENTENCE_TERMINATORS = tuple(".!?…。")


def extract_node_features(forest: DomForest) -> tuple[np.ndarray, int]:
    """Return each node's active feature indices and the total number of features.

    A feature is one combination of values in a feature cross. Text nodes and elements use
    disjoint features.
    """
    stats = _NodeStats(forest)
    columns = []
    feature_count = 0
    crosses = (
        stats.looks()
        + stats.hints()
        + stats.doubts()
        + stats.places()
        + stats.neighbours()
    )
    for cross in crosses:
        values, cardinalities = zip(_binary_category(stats.is_text), *cross)
        columns.append(feature_count + np.ravel_multi_index(values, cardinalities))
        feature_count += math.prod(cardinalities)
    return np.column_stack(columns).astype(np.int32), feature_count


class _NodeStats:
    """Per-node statistics and the categorical variables used to build feature crosses.

    ``box`` is a node's nearest ancestor-or-self that contains multiple text runs. ``best_box``
    marks the box with the most non-link text of its own in each page. ``fence`` is a node's nearest
    ancestor-or-self with a boilerplate cue.
    """

    def __init__(self, forest: DomForest) -> None:
        self.forest = forest
        self.is_text = forest.kind == TEXT
        self.index = np.arange(len(forest.kind))
        self.parent = np.where(forest.parent < 0, self.index, forest.parent)
        self.root = forest.offsets[forest.page]
        self.element = np.where(self.is_text, self.parent, self.index)

        text_lengths = np.fromiter(map(len, forest.texts), np.int64, len(self.index))
        self.chars = forest.summed_up(text_lengths)
        link_chars = forest.summed_up(forest.link_chars)
        self.runs = forest.summed_up(self.is_text)
        non_link_chars = self.chars - link_chars
        self.page_share = non_link_chars / np.maximum(non_link_chars[self.root], 1)

        self.box = forest.nearest(self.runs > 1)
        box_scores = np.bincount(
            self.box, text_lengths - forest.link_chars, len(self.index)
        )
        self.best_box = _mark_page_argmax(forest, box_scores)
        self.headline = _mark_headlines(
            forest, self.is_text, text_lengths, self.page_share[self.box]
        )
        self.holds_best = forest.summed_up(self.best_box) > 0
        self.holds_headline = forest.summed_up(self.headline) > 0
        self.in_frame = (
            forest.nearest(np.isin(forest.kind, _CONTENT_CONTAINERS)) != self.root
        )
        self.fence = forest.nearest(forest.cue > Cue.CONTENT)
        text_indices = np.where(self.is_text, self.index, len(self.index) - 1)
        self.first_run = np.minimum.accumulate(text_indices[::-1])[::-1]

        self.kind = (forest.kind, len(NODE_KINDS))
        self.cue = (forest.cue, len(Cue))
        role_masks = [
            np.isin(forest.kind, kinds) for kinds in (_HEADINGS, _PROSE, _ITEMS)
        ]
        self.role = np.select(role_masks, [1, 2, 3])[self.element], 4
        self.size = _bucketize(self.chars, 8, 20, 45, 90, 180, 400, 1000)
        self.links = _bucketize(
            link_chars / np.maximum(self.chars, 1), 0.01, 0.2, 0.5, 0.9
        )
        self.run_count = _bucketize(self.runs, 2, 3, 4, 8)
        relative_scores = box_scores / np.maximum(
            _page_maxima(forest, box_scores)[forest.page], 1
        )
        self.box_rank = _bucketize(relative_scores[self.box], 0.1, 0.3, 0.6, 1)
        self.by_best = _relative_position(forest, self.best_box, self.holds_best)
        self.near_best = _branch_distance(
            forest, self.best_box, self.holds_best, self.runs
        )

    def looks(self) -> list[FeatureCross]:
        """Build features from a node's tag, text length, punctuation and link density."""
        ends_sentence = np.fromiter(
            (text.endswith(_SENTENCE_TERMINATORS) for text in self.forest.texts), bool
        )
        return [
            [_gather_category(self.element, self.kind)],
            [self.role, self.size, _binary_category(ends_sentence)],
            [self.role, self.links, self.run_count],
            [self.role, _gather_category(self.element, self.cue), self.box_rank],
        ]

    def hints(self) -> list[FeatureCross]:
        """Build features from node and ancestor cues. Cues on article wrappers can mislead."""
        cue_ancestor = self.forest.nearest(self.forest.cue >= Cue.CONTENT)
        boilerplate_ancestor = self.fence
        has_headline, has_best_box, in_container = map(
            _binary_category, (self.holds_headline, self.holds_best, self.in_frame)
        )
        page_has_container = _gather_category(
            self.root, _binary_category(self.forest.summed_up(self.in_frame) > 0)
        )
        return [
            [
                self.cue,
                _bucketize(self.page_share, 0.05, 0.2, 0.5, 0.85),
                has_headline,
                has_best_box,
            ],
            [
                _gather_category(cue_ancestor, self.cue),
                _gather_category(cue_ancestor, has_headline),
                self.role,
            ],
            [
                _gather_category(boilerplate_ancestor, self.cue),
                _gather_category(boilerplate_ancestor, has_headline),
                _gather_category(boilerplate_ancestor, has_best_box),
            ],
            [
                _gather_category(boilerplate_ancestor, self.cue),
                in_container,
                page_has_container,
            ],
            [
                _binary_category(self.headline),
                self.role,
                _gather_category(boilerplate_ancestor, in_container),
            ],
        ]

    def doubts(self) -> list[FeatureCross]:
        """Build features that detect false-positive boilerplate cues.

        Signals include a weak cue source, same-style siblings without a boilerplate cue, and a
        same-style element that contains the headline.
        """
        forest = self.forest
        boilerplate_ancestor = self.fence
        in_boilerplate = boilerplate_ancestor != self.root
        # Fall back to the first text run of the best box if the page has no headline.
        is_reference = np.where(
            self.holds_headline[self.root], self.headline, self.best_box
        )
        headline = _page_maxima(
            forest, np.where(is_reference, self.first_run, self.root)
        )[forest.page]
        matches_headline = in_boilerplate & (
            forest.style[boilerplate_ancestor]
            == forest.style[boilerplate_ancestor[headline]]
        )
        matches_headline &= (
            forest.cue[boilerplate_ancestor]
            == forest.cue[boilerplate_ancestor[headline]]
        )
        starts_with_heading = (self.runs > 1) & (self.role[0][self.first_run] == 1)
        sibling_counts = _count_similar_siblings(
            forest, starts_with_heading, forest.cue <= Cue.CONTENT
        )
        cue_source = (
            np.where(
                in_boilerplate, forest.basis[boilerplate_ancestor], len(CueSource)
            ),
            len(CueSource) + 1,
        )
        containment_flags = _binary_category(
            self.holds_headline[boilerplate_ancestor]
        ), _binary_category(self.holds_best[boilerplate_ancestor])

        # Text in the headline's <article> is almost always content unless under a boilerplate cue.
        article = forest.nearest(forest.kind == NODE_KIND_IDS["article"])
        article_context = (
            np.select([article == self.root, self.holds_headline[article]], [0, 1], 2),
            3,
        )
        is_candidate = _binary_category(
            ~in_boilerplate
            | self.holds_headline[boilerplate_ancestor]
            | matches_headline
        )
        return [
            [cue_source, *containment_flags],
            [
                cue_source,
                _gather_category(boilerplate_ancestor, self.cue),
                containment_flags[0],
            ],
            [
                cue_source,
                _bucketize(sibling_counts[boilerplate_ancestor], 1, 2),
                _gather_category(boilerplate_ancestor, self.links),
            ],
            [
                _gather_category(boilerplate_ancestor, self.cue),
                _binary_category(matches_headline),
                *containment_flags,
            ],
            [article_context, is_candidate, self.role, self.links],
        ]

    def places(self) -> list[FeatureCross]:
        """Build features from a node's position relative to the headline and the best box."""
        headline_position = _relative_position(
            self.forest, self.headline, self.holds_headline
        )
        headline_distance = _branch_distance(
            self.forest, self.headline, self.holds_headline, self.runs
        )
        # The ancestor-or-self at which each node branches off the path from root to best box.
        branch = self.forest.nearest(self.holds_best[self.parent])
        role, link_density, cue = (
            _gather_category(branch, category)
            for category in (self.role, self.links, self.cue)
        )
        return [
            [headline_position, headline_distance, self.role],
            [self.by_best, self.near_best, headline_position],
            [headline_distance, self.near_best, self.box_rank],
            [
                role,
                link_density,
                _gather_category(branch, self.run_count),
                self.near_best,
            ],
            [cue, role, _binary_category(self.best_box[self.parent[branch]])],
            [
                _gather_category(branch, self.kind),
                _binary_category(self.in_frame[branch]),
                self.by_best,
            ],
        ]

    def neighbours(self) -> list[FeatureCross]:
        """Build features from a node's box, repeated items, page boundaries and nearby controls."""
        is_box = self.runs > 1
        item = self.forest.nearest(
            _count_similar_siblings(self.forest, is_box, is_box) > 1
        )
        in_list = _binary_category(item != self.root)
        item_start = self.first_run[item]
        box_start = self.first_run[self.box]
        cumulative_runs = np.cumsum(self.is_text)
        run_position = cumulative_runs - cumulative_runs[self.root]
        page_boundary = (
            np.select(
                [run_position == 1, run_position == self.runs[self.root]], [1, 2]
            ),
            3,
        )
        has_control = np.isin(self.index, self.forest.controls)
        control_ancestor = self.forest.nearest(self.forest.summed_up(has_control) > 0)
        in_widget = (control_ancestor != self.root) & ~(
            self.holds_best | self.holds_headline
        )[control_ancestor]
        run_count = _gather_category(self.box, self.run_count)
        mean_run_length = _bucketize(
            (self.chars / np.maximum(self.runs, 1))[self.box], 15, 40, 80, 160
        )
        return [
            [
                in_list,
                _gather_category(item_start, self.role),
                _gather_category(item_start, self.size),
            ],
            [
                _gather_category(box_start, self.role),
                _gather_category(box_start, self.links),
                run_count,
                in_list,
            ],
            [_gather_category(self.box, self.links), mean_run_length],
            [page_boundary, self.links, self.role],
            [
                _binary_category(in_widget),
                _gather_category(control_ancestor, self.run_count),
            ],
        ]


def _gather_category(node_indices: np.ndarray, category: Category) -> Category:
    """Gather a category's values at ``node_indices``, preserving its cardinality."""
    return category[0][node_indices], category[1]


def _binary_category(values: np.ndarray) -> Category:
    return values.astype(np.int64), 2


def _bucketize(values: np.ndarray, *boundaries: float) -> Category:
    return np.searchsorted(boundaries, values, side="right"), len(boundaries) + 1


def _relative_position(
    forest: DomForest, is_target: np.ndarray, contains_target: np.ndarray
) -> Category:
    """Encode whether each node contains, precedes or follows its page's target node, if any."""
    node_indices = np.arange(len(is_target))
    target_indices = _page_maxima(forest, np.where(is_target, node_indices, -1))[
        forest.page
    ]
    return (
        np.select(
            [target_indices < 0, contains_target, node_indices < target_indices],
            [0, 1, 2],
            3,
        ),
        4,
    )


def _branch_distance(
    forest: DomForest,
    is_target: np.ndarray,
    contains_target: np.ndarray,
    run_counts: np.ndarray,
) -> Category:
    """Count the branch points between the target and its lowest common ancestor with each node."""
    is_branch = (
        contains_target
        & (forest.parent >= 0)
        & (run_counts < run_counts[forest.parent])
    )
    branch_counts = forest.summed_up(is_branch) - is_branch
    page_has_target = _page_maxima(forest, is_target)[forest.page]
    return (
        np.where(
            page_has_target,
            branch_counts[forest.nearest(contains_target)].clip(max=4),
            5,
        ),
        6,
    )


def _page_maxima(forest: DomForest, values: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(values, forest.offsets[:-1])


def _mark_page_argmax(forest: DomForest, scores: np.ndarray) -> np.ndarray:
    """Return a mask of the first highest-scoring node in each page, if its score is positive."""
    max_indices = np.flatnonzero(
        (scores > 0) & (scores == _page_maxima(forest, scores)[forest.page])
    )
    mask = np.zeros(len(scores), bool)
    mask[max_indices[arrays.run_offsets(forest.page[max_indices])[:-1]]] = True
    return mask


def _mark_headlines(
    forest: DomForest,
    is_text: np.ndarray,
    text_lengths: np.ndarray,
    box_page_share: np.ndarray,
) -> np.ndarray:
    """Return a mask of the text run most likely to be each page's headline."""
    in_title = np.fromiter(
        (
            3 * len(text) > len(title) and text in title
            for text, title in zip(
                forest.texts, map(forest.titles.__getitem__, forest.page)
            )
        ),
        bool,
    )
    parent_kind = forest.kind[forest.parent]
    base_scores = (
        2 * (parent_kind == NODE_KIND_IDS["h1"])
        + np.isin(parent_kind, _HEADINGS[:2])
        + 2 * in_title
    )
    is_candidate = is_text & (base_scores > 0)
    scores = base_scores + (forest.link_chars < text_lengths) + box_page_share
    return _mark_page_argmax(forest, is_candidate * scores)


def _count_similar_siblings(
    forest: DomForest, is_selected: np.ndarray, count_mask: np.ndarray
) -> np.ndarray:
    """Sum ``count_mask`` over each selected node and its selected siblings of the same style."""
    keys = arrays.hash64(forest.parent[is_selected]) + forest.style[is_selected].view(
        np.uint64
    )
    _, group_ids = np.unique(keys, return_inverse=True)
    counts = np.zeros(len(is_selected), np.int64)
    counts[is_selected] = np.bincount(group_ids, count_mask[is_selected])[group_ids]
    return counts
