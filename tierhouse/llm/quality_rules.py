"""Filter documents with two heuristic rules and a logistic regression on hashed n-grams.

The rules reject texts that are too short or too repetitive. The rest are classified on word
unigrams, word bigrams and character n-grams, hashed into a fixed number of features. The model is
trained with Spark ML and calibrated on held-out labelled rows, so fixed probability thresholds
are comparable across models.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, count_if
from pyspark.sql.types import StructType

from tierhouse.llm import arrays
from tierhouse.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_text_slices,
    with_text_columns,
)
from tierhouse.llm.fitting import bounded_sample, fit_sigmoid, lot, sigmoid
from tierhouse.llm.words import TokenizedTexts
from tierhouse.runtime import materialize_as_parquet

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3

_HELD_OUT_FRACTION = 0.25
# Minimum number of held-out rows per class required for calibration.
_MIN_HELD_OUT = 3
_ITERATIONS = 30
_ROWS_PER_TASK = 2000
_SATURATED_LOG_ODDS = 20.0


@dataclass(frozen=True)
class Thresholds:
    """Limits for the two rules, and minimum probabilities to keep a text or grade it ``high``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    keep: float = 0.5
    high: float = 0.9


@dataclass(frozen=True)
class NgramFeatures:
    """Word and character n-grams of the given sizes, hashed into ``2 ** bits`` features."""

    word_sizes: tuple[int, ...] = (1, 2)
    character_sizes: tuple[int, ...] = (3,)
    bits: int = 18

    def of(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return CSR (indices, values, offsets), with sqrt(relative frequency) as the values."""
        shift = np.uint64(64 - self.bits)
        keys = np.concatenate(
            [
                text_idx << self.bits | (hashes >> shift).view(np.int64)
                for text_idx, hashes in self._grams(words)
            ]
        )
        keys.sort()
        run_offsets = arrays.run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        row_offsets = np.searchsorted(keys, np.arange(len(words.offsets)) << self.bits)
        row_totals = np.repeat(np.diff(run_offsets[row_offsets]), np.diff(row_offsets))
        return (
            keys & (1 << self.bits) - 1,
            np.sqrt(np.diff(run_offsets) / row_totals),
            row_offsets,
        )

    def _grams(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of n-grams as (text indices, hashes)."""
        for size in self.word_sizes:
            ngram_starts, hashes = words.ngrams(size)
            yield words.text_of[ngram_starts], hashes
        code_points, offsets = words.characters()
        for size in self.character_sizes:
            for start, stop, chunk_offsets in arrays.iter_chunks(offsets, SLICE_BYTES):
                text_idx = arrays.offsets_to_segment_ids(chunk_offsets)
                ngram_starts = np.arange(start, stop)
                in_bounds = ngram_starts + size <= offsets[1:][text_idx]
                hashes = np.full(stop - start, size, np.uint64)
                for shift in range(size):
                    shifted_points = code_points[start + shift : stop + shift]
                    hashes[: len(shifted_points)] += shifted_points
                    hashes *= arrays.GOLDEN_GAMMA
                yield text_idx[in_bounds], hashes[in_bounds]


@dataclass(frozen=True)
class NgramModel:
    """Linear model that predicts the log odds of good quality from hashed n-gram features."""

    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def log_odds(self, words: TokenizedTexts) -> np.ndarray:
        indices, values, offsets = self.features.of(words)
        return (
            arrays.segment_sums(self.weights[indices] * values, offsets, float)
            + self.intercept
        )


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    max_rows: int = 10_000,
    penalty: float = 1e-5,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> NgramModel:
    """Fit an n-gram model on a sample of at most ``max_rows`` labels, joined to ``docs`` by id.

    Null ids and labels other than 0 or 1 are ignored, and examples are deduplicated by text and
    label. If there is only one class, the model always predicts that label; if there are no
    labels, it always predicts 1. If there are too few rows for a holdout set, the model is trained
    on all rows and left uncalibrated.
    """
    labels_df = labels.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).cast("double").alias("label"),
    )
    sample_df = bounded_sample(
        labels_df.filter("id IS NOT NULL AND label IN (0, 1)"), "id", max_rows
    )
    texts_df = docs.select(
        col(text_column).alias("text"), col(id_column).cast("long").alias("id")
    )
    examples_df = (
        texts_df.join(broadcast(sample_df), "id").select("text", "label").distinct()
    )
    examples_df = examples_df.withColumn("held_out", lot("text") < _HELD_OUT_FRACTION)
    examples_df = materialize_as_parquet(examples_df)

    class_counts = examples_df.groupBy("label").agg(
        count_if("held_out").alias("out"), count("*")
    )
    class_counts = class_counts.collect()
    if len(class_counts) < 2:
        label = class_counts[0].label if class_counts else 1
        return NgramModel(
            features,
            np.zeros(1 << features.bits),
            (2 * label - 1) * _SATURATED_LOG_ODDS,
        )
    if not all(
        _MIN_HELD_OUT <= held_out < total for _, held_out, total in class_counts
    ):
        return _fit_logistic_regression(examples_df, features, penalty)

    model = _fit_logistic_regression(
        examples_df.filter("NOT held_out"), features, penalty
    )
    margins_df = map_text_slices(
        examples_df.filter("held_out").select("text", "label"),
        lambda texts, labels: (model.log_odds(TokenizedTexts(texts)), labels),
        "margin double, label double",
    )
    slope, bias = fit_sigmoid(
        *(column.to_numpy() for column in margins_df.toArrow().columns)
    )
    return NgramModel(features, slope * model.weights, slope * model.intercept + bias)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: Thresholds = Thresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Add or replace quality metric and filter result columns, computed on the untruncated text.

    - ``n_words``, ``word_chars``: number of words, and of code points in those words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words in trigrams that occur more than once in the text.
    - ``base_failed``: whether either rule rejects the text.
    - ``probability``, ``grade``: the model's prediction and its bucket (low, medium or high).
    - ``kept``: whether the text passes both rules and is not graded low.

    Thresholds are inclusive. Null text is treated as empty, so it fails the minimum word count.
    Rows are evaluated independently, so duplicates get the same result.
    """
    schema = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, base_failed boolean, kept boolean, probability double, grade string"""
    return with_text_columns(
        docs, [text_column], partial(_evaluate_quality, model, thresholds), schema
    )


def _evaluate_quality(
    model: NgramModel, thresholds: Thresholds, texts: pa.Array
) -> Columns:
    words = TokenizedTexts(texts)
    repeat_counts = words.repeated_words(REPEAT_WINDOW)
    too_short = words.counts < thresholds.min_words
    fails_rules = too_short | (
        100 * repeat_counts > thresholds.max_repeat_percent * words.counts
    )
    probability = sigmoid(model.log_odds(words))
    grade_idx = np.searchsorted(
        [thresholds.keep, thresholds.high], probability, side="right"
    )
    return (
        words.counts,
        words.word_characters(),
        words.count_bytes(words.among(SYMBOLS)),
        words.lines()[1],
        repeat_counts,
        fails_rules,
        ~fails_rules & (grade_idx > 0),
        probability,
        pa.array(["low", "medium", "high"]).take(grade_idx),
    )


def _fit_logistic_regression(
    examples_df: DataFrame, features: NgramFeatures, penalty: float
) -> NgramModel:
    vectors_df = map_text_slices(
        examples_df.select("text", "label"),
        lambda texts, labels: (_to_sparse_vectors(features, texts), labels),
        StructType().add("features", VectorUDT()).add("label", "double"),
    )
    estimator = LogisticRegression(
        maxIter=_ITERATIONS, regParam=penalty, standardization=False
    )
    # Each task returns a full gradient per iteration, so use large partitions to amortize the cost.
    num_partitions = math.ceil(examples_df.count() / _ROWS_PER_TASK)
    lr_model = estimator.fit(
        materialize_as_parquet(vectors_df).coalesce(num_partitions)
    )
    return NgramModel(features, lr_model.coefficients.toArray(), lr_model.intercept)


def _to_sparse_vectors(features: NgramFeatures, texts: pa.Array) -> pa.Array:
    """Featurize texts as Arrow structs in Spark ML's sparse ``VectorUDT`` layout."""
    indices, values, offsets = features.of(TokenizedTexts(texts))
    fields = {
        "type": np.zeros(len(texts), np.int8),
        "size": np.full(len(texts), 1 << features.bits, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))
