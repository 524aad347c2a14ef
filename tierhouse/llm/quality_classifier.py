"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, making the fit
linear. Each partition computes partial sums of the normal equations, and only the fixed-size
totals are collected to the driver. The sums are tracked per cross-validation fold, so every
labelled row also gets an out-of-fold score. These scores are used to select the ridge penalty and
to calibrate probabilities with isotonic regression. All labelled rows are used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, stddev, zeroifnull

from tierhouse.llm import arrays
from tierhouse.llm.batches import (
    Columns,
    map_batches,
    map_text_slices,
    with_text_columns,
)
from tierhouse.llm.fitting import fit_isotonic
from tierhouse.llm.rows import pack_row, unpack_row
from tierhouse.llm.words import TokenizedTexts
from tierhouse.runtime import materialize_as_parquet, materialize_and_measure

_FOLDS = 5
_PENALTIES = np.geomspace(1e-3, 10, 9)
_NUM_STATISTICS = 16
# Prevents statistics with near-zero variance in the training data from dominating the distances.
_MIN_STDDEV = 0.05
_SCORE_BINS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map that approximates a Gaussian kernel, plus an intercept column."""

    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def around(
        cls, means: np.ndarray, bandwidths: np.ndarray, num_features: int, seed: int
    ) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        directions = (
            rng.standard_normal((len(means), num_features)) / bandwidths[:, None]
        )
        return cls(
            directions, rng.uniform(0, 2 * np.pi, num_features) - means @ directions
        )

    def of(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos(statistics @ self.directions + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """Feature map, ridge ``weights`` and calibration ``curve`` as (scores, probabilities)."""

    features: FourierFeatures
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return np.interp(
            self.features.of(text_statistics(texts)) @ self.weights, *self.curve
        )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text: log-scaled sizes and square-root-scaled ratios."""
    words = TokenizedTexts(texts)
    word_counts = np.maximum(words.counts, 1)
    char_counts = np.maximum(words.word_characters(), 1)
    line_counts, duplicate_line_counts = words.lines()
    word_lengths = words.ends - words.starts
    is_upper = words.between("A", "Z")
    is_digit = words.between("0", "9")
    is_period = words.among(".")
    is_separator = words.among(",;:")
    is_emphasis = words.among("!?")
    is_punctuation = is_period | is_separator | is_emphasis | words.among("'\"-()")
    is_common_char = words.between("a", "z") | is_upper | is_digit | is_punctuation
    sizes = [
        words.counts,
        char_counts / word_counts,
        words.counts / np.maximum(line_counts, 1),
    ]
    ratios = [
        words.count_bytes(is_upper) / char_counts,
        words.count_bytes(is_digit) / char_counts,
        words.count_bytes(is_emphasis) / char_counts,
        words.count_bytes(words.in_word & ~is_common_char & (words.data < 0x80))
        / char_counts,
        words.count_words(is_period[words.ends - 1]) / word_counts,
        words.count_words(is_separator[words.ends - 1]) / word_counts,
        words.count_words(is_upper[words.starts]) / word_counts,
        words.count_words(word_lengths == 1) / word_counts,
        words.count_words((word_lengths > 1) & (word_lengths <= 3)) / word_counts,
        words.distinct_words() / word_counts,
        words.repeated_words(3) / word_counts,
        words.repeated_words(8) / word_counts,
        duplicate_line_counts / np.maximum(line_counts, 1),
    ]
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 256,
    bandwidth: float = 1.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a quality model on documents labelled 0 or 1, ignoring other labels and null ids.

    ``bandwidth`` is the kernel width relative to a document's typical distance from the mean.
    Rows are not deduplicated. If there is only one class, the model always predicts that label;
    if there are no labels, it always predicts 1. Only statistics are shuffled, never texts.
    """
    train_labels = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("double").alias("label"),
    )
    train_labels = materialize_and_measure(train_labels.filter("label IN (0, 1)"))
    texts_df = docs.select(
        F.col(text_column).alias("text"), F.col(id_column).cast("long").alias("id")
    )
    # Computing statistics for unlabelled texts is cheaper than a shuffle join to filter them out.
    if train_labels.small:
        texts_df = texts_df.join(train_labels.join_side, "id", "left_semi")
    statistics_df = map_text_slices(
        texts_df.select("text", "id"),
        lambda texts, ids: (ids, arrays.rows_to_lists(text_statistics(texts))),
        "id long, statistics array<double>",
    )
    # Duplicates have identical statistics and hash to the same fold, which prevents data leakage.
    examples_df = materialize_as_parquet(
        statistics_df.join(train_labels.rows.hint("merge"), "id").selectExpr(
            "statistics", "label", f"pmod(xxhash64(statistics), {_FOLDS}) AS fold"
        )
    )
    means, stddevs = _compute_mean_std(examples_df)
    bandwidths = np.maximum(stddevs, _MIN_STDDEV) * bandwidth * np.sqrt(_NUM_STATISTICS)
    feature_map = FourierFeatures.around(means, bandwidths, features, seed)

    by_fold = _normal_equations(examples_df, feature_map)
    gram_matrix = by_fold.sum(axis=0)
    if not gram_matrix.any():
        return QualityModel(
            feature_map, np.zeros(features + 1), (np.zeros(1), np.ones(1))
        )
    penalty = min(_PENALTIES, key=partial(_held_out_error, by_fold))
    curve = _fit_calibration_curve(
        examples_df, feature_map, _fit_fold_weights(by_fold, penalty)
    )
    return QualityModel(feature_map, _solve_ridge(gram_matrix, penalty), curve)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the predicted probability of label 1.

    The score depends only on the full, untruncated text, so duplicates get the same score.
    Null text is treated as empty.
    """
    return with_text_columns(
        docs, [text_column], lambda texts: [model.probabilities(texts)], "score double"
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with the input columns unchanged."""
    packed_df = docs.select(pack_row())
    scored_df = score_quality(
        packed_df.withColumn("text", F.col("row")[text_column]), model
    )
    return unpack_row(scored_df.filter(F.col("score") >= min_score), {})


def _compute_mean_std(examples_df: DataFrame) -> np.ndarray:
    """Return the mean and standard deviation of each statistic."""
    stat_cols = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    moments = [
        array(*(zeroifnull(agg(col)) for col in stat_cols)) for agg in (avg, stddev)
    ]
    return np.array(examples_df.agg(*moments).first())


def _normal_equations(
    examples_df: DataFrame, feature_map: FourierFeatures
) -> np.ndarray:
    """Return the Gram matrix A'A per fold, where each row of A is the features, then the label."""
    dim = len(feature_map.phases) + 2

    def compute_partition_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sums = np.zeros((_FOLDS, dim, dim))
        for batch in batches:
            features, labels, folds = _unpack_batch(batch, feature_map)
            for fold in range(_FOLDS):
                augmented = np.column_stack(
                    [features[folds == fold], labels[folds == fold]]
                )
                partial_sums[fold] += augmented.T @ augmented
        if partial_sums.any():
            yield np.arange(_FOLDS * dim), arrays.rows_to_lists(
                partial_sums.reshape(-1, dim)
            )

    partials_df = map_batches(
        examples_df, compute_partition_sums, "line long, sums array<double>"
    )
    vector_sum = vector_to_array(Summarizer.sum(array_to_vector(F.col("sums"))))
    totals = partials_df.groupBy("line").agg(vector_sum.alias("sums")).toArrow()
    gram_rows = np.zeros((_FOLDS * dim, dim))
    gram_rows[totals["line"].to_numpy()] = arrays.lists_to_rows(
        totals["sums"].combine_chunks(), dim
    )
    return gram_rows.reshape(_FOLDS, dim, dim)


def _solve_ridge(gram_matrix: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the ridge weights.

    The intercept is barely regularized, so out-of-distribution documents score near the mean.
    """
    penalties = np.append(np.full(len(gram_matrix) - 2, penalty), 1e-6)
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + np.diag(penalties), gram_matrix[:-1, -1]
    )


def _fit_fold_weights(by_fold: np.ndarray, penalty: float) -> np.ndarray:
    """Fit ridge weights for each fold, training on all the other folds."""
    return np.array(
        [
            _solve_ridge(train_gram, penalty)
            for train_gram in by_fold.sum(axis=0) - by_fold
        ]
    )


def _held_out_error(by_fold: np.ndarray, penalty: float) -> float:
    residual_coefs = np.column_stack(
        [_fit_fold_weights(by_fold, penalty), np.full(_FOLDS, -1)]
    )
    return np.einsum("fi,fij,fj", residual_coefs, by_fold, residual_coefs)


def _fit_calibration_curve(
    examples_df: DataFrame, feature_map: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin all out-of-fold scores in Spark, then fit an isotonic regression to the bins."""

    def bin_held_out_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            features, labels, folds = _unpack_batch(batch, feature_map)
            scores = (features * fold_weights[folds]).sum(axis=1)
            yield np.rint(scores.clip(0, 1) * _SCORE_BINS), labels

    by_bin = map_batches(
        examples_df, bin_held_out_scores, "step double, label double"
    ).groupBy("step")
    bins, positives, counts = np.transpose(
        sorted(by_bin.agg(F.sum("label"), count("*")).collect())
    )
    return fit_isotonic(bins / _SCORE_BINS, positives, counts)


def _unpack_batch(
    batch: pa.RecordBatch, feature_map: FourierFeatures
) -> tuple[np.ndarray, ...]:
    statistics = arrays.lists_to_rows(batch["statistics"], _NUM_STATISTICS)
    return (
        feature_map.of(statistics),
        batch["label"].to_numpy(),
        batch["fold"].to_numpy(),
    )
