"""Identify the language of a text with one Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts. These counts are used to fit an
interpolated Kneser-Ney model per language, stored in sorted hash arrays, or in a table if it is too
large for memory. The predicted language is the one with the lowest cross-entropy, in nats per
character. Two-fold cross-validation on the labelled texts calibrates the confidence scores and the
cross-entropy threshold above which a prediction is rejected.

Text is normalized to lower-case letters and combining marks. Any run of other characters collapses
to a single space.
"""

from __future__ import annotations

import itertools
import math
import unicodedata
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    median,
    monotonically_increasing_id,
    sqrt,
    struct,
    xxhash64,
)

from tierhouse.llm import arrays
from tierhouse.llm.batches import (
    Columns,
    decode_texts,
    map_batches,
    iter_text_slices,
    with_text_columns,
)
from tierhouse.llm.language_tables import UNSEEN_PROBABILITY, ModelTable
from tierhouse.runtime import materialize, materialize_as_parquet

UNDETERMINED = "und"
# Every text is scored by every model, so reject implausibly large label sets.
MAX_LANGUAGES = 10_000

_PADDING, _SPACE = 0, ord(" ")
_SLICE_BYTES = 2 << 20
_COUNTS_PER_TASK = 500_000
_MIN_CALIBRATION_TEXTS = 20
_SHARPNESS_GRID = np.geomspace(0.05, 50, 61)
# Texts differ in topic, so entropy variance stops shrinking beyond roughly this many characters.
_SATURATION_LENGTH = 1000


@dataclass(frozen=True)
class HashLookup:
    """A hash-to-value lookup backed by binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        idx = np.searchsorted(self.hashes, keys).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[idx] == keys, self.values[idx], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities and context backoff weights per n-gram order, unigrams first."""

    chances: tuple[HashLookup, ...]
    backoffs: tuple[HashLookup, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from distinct n-grams, one per row. Lower orders use continuation counts."""
        probs, backoffs = [], []
        while ngrams.shape[1]:
            n1 = (counts == 1).sum() + 1
            n2 = (counts == 2).sum() + 1
            discount = n1 / (n1 + 2 * n2)
            contexts, context_idx = np.unique(
                _hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            backoffs.append(
                HashLookup(contexts, discount * np.bincount(context_idx) / totals)
            )
            sort_idx = np.argsort(hashes := _hash_rows(ngrams))
            discounted = (counts - discount) / totals[context_idx]
            probs.append(HashLookup(hashes[sort_idx], discounted[sort_idx]))

            ngrams = ngrams[:, 1:]
            _, first_idx, counts = np.unique(
                _hash_rows(ngrams), return_index=True, return_counts=True
            )
            ngrams = ngrams[first_idx]
        return cls(tuple(probs[::-1]), tuple(backoffs[::-1]))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their calibration parameters.

    ``sharpness`` converts entropy differences to log odds. A text is rejected if its entropy
    exceeds its language's median (``typical``) by more than ``tolerance``, scaled for text length.
    """

    order: int
    models: Mapping[str, CharacterModel] | ModelTable
    sharpness: float = 1.0
    typical: Mapping[str, float] = field(default_factory=dict)
    tolerance: float = math.inf

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per model (nats per character) and its character count.

        Requires in-memory models; ``identify_language`` also supports table-backed models.
        """
        nats = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, ngram_idx, offsets in _extract_ngrams(texts, self.order):
            is_character = ngrams[:, -1] != _PADDING
            lengths += arrays.segment_sums(is_character[ngram_idx], offsets)
            for model_idx, probs in enumerate(self._chances(ngrams)):
                surprisal = -np.log(probs) * is_character
                nats[:, model_idx] += arrays.segment_sums(
                    surprisal[ngram_idx], offsets, np.float64
                )
        return nats / np.maximum(lengths, 1)[:, None], lengths

    def _chances(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per model, the probability of each n-gram's last character given its context."""
        # Look up each distinct lower-order n-gram and context once, in ascending hash order.
        lookup_keys = [
            [
                np.unique(_hash_rows(part), return_inverse=True)
                for part in (suffixes, suffixes[:, :-1])
            ]
            for suffixes in (ngrams[:, -size:] for size in range(1, self.order + 1))
        ]
        for model in self.models.values():
            prob = UNSEEN_PROBABILITY
            for level, ((hashes, hash_idx), (contexts, context_idx)) in enumerate(
                lookup_keys
            ):
                backoff = model.backoffs[level].get(contexts, 1.0)[context_idx]
                prob = model.chances[level].get(hashes, 0.0)[hash_idx] + backoff * prob
            yield prob


def fit_language_models(
    labelled_df: DataFrame,
    order: int = 5,
    false_rejections: float = 0.005,
    max_ngrams: int = 4_000_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModels:
    """Fit models on all rows with a language label and at least one letter, including duplicates.

    Models with up to ``max_ngrams`` distinct n-grams in total are sent to every task. Larger models
    are stored in a table and scored with joins, which is slower but gives the same results.

    Each distinct text is also scored out of fold. The rejection threshold is set so that a fraction
    ``false_rejections`` of these texts is rejected. With too few texts, rejection is disabled.
    """
    rows = labelled_df.select(
        col(text_column).alias("text"),
        col(language_column).cast("string").alias("language"),
    ).dropna()
    if rows.select("language").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    # Split by text hash so duplicates land in the same fold and cannot leak into held-out scores.
    rows = rows.withColumn("in_first", xxhash64("text") < 0)

    counts = _count_ngrams_by_language(rows, order)
    build_models = (
        _build_models if counts.count() <= max_ngrams else ModelTable.from_counts
    )

    def fit_from_counts(count_expr: str) -> LanguageModels:
        train_counts = counts.selectExpr(
            "language", "gram", f"{count_expr} AS count"
        ).filter("count > 0")
        return LanguageModels(order, build_models(train_counts, order))

    folds = [
        _score_held_out(rows.filter("in_first"), fit_from_counts("total - in_first")),
        _score_held_out(rows.filter("NOT in_first"), fit_from_counts("in_first")),
    ]
    return _calibrate(fit_from_counts("total"), folds, false_rejections)


def identify_language(
    docs: DataFrame, models: LanguageModels, text_column: str = "text"
) -> DataFrame:
    """Add language prediction columns, replacing any of the same name. Texts are not truncated.

    ``best_language`` has the lowest ``cross_entropy``, with ties broken by name. ``confidence`` is
    its posterior probability among the known languages. ``language`` equals ``best_language``, or
    ``und`` if the text exceeds the rejection threshold. Null texts and texts without letters get
    ``und`` in both columns, confidence 0 and a null entropy, as do all texts if no model was
    fitted. Rows are scored independently, so duplicates get the same result.
    """
    schema = (
        "best_language string, confidence double, cross_entropy double, language string"
    )
    if isinstance(models.models, ModelTable):
        scores_column = f"_{uuid.uuid4().hex}"
        predict = partial(
            _predict_from_entropies, replace(models, models={}), list(models.models)
        )
        num_languages = len(models.models)

        def predict_batch(
            _: pa.Array, entropies: pa.Array, lengths: pa.Array
        ) -> Columns:
            return predict(
                arrays.lists_to_rows(entropies, num_languages), lengths.to_numpy()
            )

        scored = _score_with_join(docs, models.models, text_column, scores_column)
        input_columns = [
            text_column,
            f"{scores_column}.entropies",
            f"{scores_column}.length",
        ]
        return with_text_columns(scored, input_columns, predict_batch, schema).drop(
            scores_column
        )
    return with_text_columns(
        docs, [text_column], partial(_identify_batch, models), schema, _SLICE_BYTES
    )


def _identify_batch(models: LanguageModels, texts: pa.Array) -> Columns:
    if not models.models:
        return [
            [value] * len(texts) for value in (UNDETERMINED, 0.0, None, UNDETERMINED)
        ]
    return _predict_from_entropies(
        models, list(models.models), *models.entropies(texts)
    )


def _predict_from_entropies(
    models: LanguageModels,
    languages: Sequence[str],
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> Columns:
    best_idx = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    medians = np.array(
        [models.typical.get(language, math.inf) for language in languages]
    )
    accepted = (min_entropy - medians[best_idx]) * _length_weights(
        np.maximum(lengths, 1)
    ) <= models.tolerance
    confidence = np.exp(
        _log_posteriors(entropies, lengths, models.sharpness).max(axis=1)
    )
    best_languages = np.where(
        lengths > 0, np.array(languages, object)[best_idx], UNDETERMINED
    )
    return (
        best_languages,
        confidence * (lengths > 0),
        pa.array(min_entropy, mask=lengths == 0),
        np.where(accepted, best_languages, UNDETERMINED),
    )


def _score_with_join(
    docs: DataFrame, table: ModelTable, text_column: str, output_column: str
) -> DataFrame:
    """Add a struct column with the ``entropies`` and ``length`` of each text."""
    docs = materialize(docs.withColumn(output_column, monotonically_increasing_id()))
    count_ngrams = partial(_count_ngrams_by_text, table.order)
    schema = "text long, gram binary, count long"
    ngram_counts = map_batches(
        docs.select(text_column, output_column), count_ngrams, schema
    )
    temp_column = f"{output_column}_found"
    scores = table.entropies(ngram_counts).select("text", struct("entropies", "length"))
    default_scores = expr(
        f"struct(array_repeat(0D, {len(table)}) AS entropies, 0L AS length)"
    )
    joined = docs.join(scores.toDF(output_column, temp_column), output_column, "left")
    return joined.withColumn(output_column, coalesce(temp_column, default_scores)).drop(
        temp_column
    )


def _score_held_out(rows: DataFrame, models: LanguageModels) -> DataFrame | None:
    """Score each distinct text in a known language. ``truth`` is the model index of its label."""
    if not (languages := list(models.models)):
        return None

    def score_batch(texts: pa.Array) -> Columns:
        entropies, lengths = models.entropies(texts)
        return arrays.rows_to_lists(entropies), lengths

    texts = rows.filter(col("language").isin(languages))
    if isinstance(models.models, ModelTable):
        scored = _score_with_join(texts, models.models, "text", "scores").select(
            "*", "scores.*"
        )
    else:
        schema = "entropies array<double>, length long"
        scored = with_text_columns(texts, ["text"], score_batch, schema, _SLICE_BYTES)
    return materialize_as_parquet(
        scored.filter("length > 0")
        .selectExpr(
            "language", "entropies", "length", "unhex(sha2(text, 256)) AS digest"
        )
        .dropDuplicates(["language", "digest"])
        .drop("digest")
        .withColumn(
            "truth", array_position(lit(languages), col("language")).cast("int") - 1
        )
    )


def _calibrate(
    models: LanguageModels, folds: Sequence[DataFrame | None], rejection_rate: float
) -> LanguageModels:
    folds = [fold for fold in folds if fold is not None]
    if (num_texts := sum(fold.count() for fold in folds)) < _MIN_CALIBRATION_TEXTS:
        return models
    sum_errors = partial(_squared_errors, num_texts / (num_texts + 1))
    errors = (
        map_batches(fold, sum_errors, "sharpness double, error double")
        for fold in folds
    )
    totals = (
        reduce(DataFrame.union, errors)
        .groupBy("sharpness")
        .agg(F.sum("error").alias("error"))
    )

    # Exact percentiles keep a counter per distinct value, so round to bound memory usage.
    held_out = reduce(DataFrame.union, folds).withColumn(
        "entropy", expr("entropies[truth]")
    )
    medians = held_out.groupBy("language").agg(
        median(F.round("entropy", 4)).alias("typical")
    )
    length_weight = sqrt(col("length") / (1 + col("length") / _SATURATION_LENGTH))
    excess = ceil((col("entropy") - col("typical")) * length_weight * 1000) / 1000
    excess_df = held_out.join(broadcast(medians), "language").select(
        excess.alias("excess")
    )
    quantile_expr = (
        f"percentile_disc({1 - rejection_rate}D) WITHIN GROUP (ORDER BY excess)"
    )
    return replace(
        models,
        sharpness=totals.orderBy("error", "sharpness").first().sharpness,
        typical=dict(medians.collect()),
        tolerance=excess_df.selectExpr(quantile_expr).first()[0],
    )


def _squared_errors(
    target: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Sum squared posterior errors per sharpness, using ``target`` as the true-label probability."""
    errors = np.zeros(len(_SHARPNESS_GRID))
    for batch in batches:
        entropies = arrays.lists_to_rows(batch["entropies"], len(batch["entropies"][0]))
        label_idx = np.arange(len(batch)), batch["truth"].to_numpy()
        for i, sharpness in enumerate(_SHARPNESS_GRID):
            probs = np.exp(
                _log_posteriors(entropies, batch["length"].to_numpy(), sharpness)
            )
            probs[label_idx] -= target
            errors[i] += (probs**2).sum()
    yield _SHARPNESS_GRID, errors


def _length_weights(lengths: np.ndarray) -> np.ndarray:
    """Return the inverse standard error of the mean entropy for each text length."""
    return np.sqrt(lengths / (1 + lengths / _SATURATION_LENGTH))


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * _length_weights(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _build_models(counts: DataFrame, order: int) -> dict[str, CharacterModel]:
    counts_table, models = counts.toArrow(), {}
    for language in sorted(counts_table["language"].unique().to_pylist()):
        lang_counts = counts_table.filter(pc.field("language") == language)
        ngrams, _ = arrays.from_binary(lang_counts["gram"].combine_chunks(), np.uint32)
        models[language] = CharacterModel.from_counts(
            ngrams.reshape(-1, order), lang_counts["count"].to_numpy()
        )
    return models


def _count_ngrams_by_language(rows: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, overall (``total``) and in the first fold (``in_first``)."""
    partial_counts = map_batches(
        rows.select("text", "language", "in_first"),
        partial(_count_partition_ngrams, order),
        "language string, in_first boolean, gram binary, count long",
    )
    totals = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("total"), expr("sum(if(in_first, count, 0)) AS in_first")
    )
    return materialize_as_parquet(totals)


def _count_ngrams_by_text(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield n-gram counts per text id. Long texts are counted one chunk at a time."""
    for batch in batches:
        for row_slice in iter_text_slices(batch.column(0)):
            texts, text_ids = batch[row_slice].columns
            for ngrams, ngram_idx, offsets in _extract_ngrams(texts, order):
                pairs = arrays.offsets_to_segment_ids(offsets) * len(ngrams) + ngram_idx
                pairs, counts = np.unique(
                    pairs[ngrams[ngram_idx, -1] != _PADDING], return_counts=True
                )
                text_idx, pair_ngram_idx = np.divmod(pairs, len(ngrams))
                yield text_ids.take(text_idx), arrays.rows_to_binary(
                    ngrams[pair_ngram_idx]
                ), counts


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Pre-aggregate a partition's n-gram counts, flushing whenever the buffer grows too large."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["language", "in_first", "gram"], False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer: list[pa.Table] = []
    for counts in (
        counts for batch in batches for counts in _count_batch_ngrams(batch, order)
    ):
        buffer.append(counts)
        if sum(map(len, buffer)) > 2 * _COUNTS_PER_TASK:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) > _COUNTS_PER_TASK:
                yield from (
                    out_batch.columns for out_batch in buffer.pop().to_batches()
                )
    if buffer:
        yield from (
            out_batch.columns for out_batch in merge_counts(buffer).to_batches()
        )


def _count_batch_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.Table]:
    """Yield n-gram counts for each text chunk, by language and fold."""
    _, languages, folds = batch.columns
    for language, in_first in set(zip(languages.to_pylist(), folds.to_pylist())):
        texts = batch["text"].filter(
            pc.and_(pc.equal(languages, language), pc.equal(folds, in_first))
        )
        chunk_iters = (
            _extract_ngrams(texts[row_slice], order)
            for row_slice in iter_text_slices(texts, _SLICE_BYTES)
        )
        for ngrams, ngram_idx, _ in itertools.chain.from_iterable(chunk_iters):
            columns = {
                "language": pa.repeat(language, len(ngrams)),
                "in_first": pa.repeat(in_first, len(ngrams)),
                "gram": arrays.rows_to_binary(ngrams),
                "count": np.bincount(ngram_idx),
            }
            yield pa.table(columns).filter(ngrams[:, -1] != _PADDING)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, the n-gram index per end position, and text offsets."""
    symbols, offsets = _encode_texts(texts, order)
    symbols = np.append(np.full(order, _PADDING, np.uint32), symbols)
    windows = np.lib.stride_tricks.sliding_window_view(symbols, order)[1:]
    for start, stop, chunk_offsets in arrays.iter_chunks(
        offsets, 3 * _SLICE_BYTES // 2
    ):
        encoded = pa.array(_hash_rows(windows[start:stop])).dictionary_encode()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        window_idx = np.empty(len(encoded.dictionary), np.intp)
        window_idx[ngram_idx] = np.arange(start, stop)
        yield windows[window_idx], ngram_idx, chunk_offsets


def _encode_texts(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text as padding plus space-terminated words, or only padding if it has no letters."""
    lowered = (
        unicodedata.normalize("NFC", text).lower() for text in decode_texts(texts)
    )
    padded = [
        " " * padding + text * any(map(str.isalpha, text)) + " " for text in lowered
    ]
    offsets = arrays.counts_to_offsets(list(map(len, padded)))
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    symbol_lookup = np.zeros(code_points.max() + 1, np.uint32)
    symbol_lookup[code_points] = _SPACE
    for code_point in np.flatnonzero(symbol_lookup):
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbol_lookup[code_point] = code_point
    symbols = symbol_lookup[code_points]
    symbols[offsets[:-1, None] + np.arange(padding)] = _PADDING
    is_extra_space = np.append(
        False, (symbols[1:] == _SPACE) & (symbols[:-1] <= _SPACE)
    )
    return symbols[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes += symbols
        hashes *= arrays.GOLDEN_GAMMA
    return hashes
