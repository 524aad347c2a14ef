"""Tests for the n-gram rules and the kernel classifier on held-out data and small training sets."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    make_labelled_documents,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_rows, read_table, collect_rows, run_duckdb_sql
from tierhouse.llm import quality_rules, queries
from tierhouse.llm.crosscheck import RULE_STATISTICS_SQL
from tierhouse.llm.fitting import bounded_sample, fit_isotonic, fit_sigmoid, sigmoid
from tierhouse.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    score_quality,
)
from tierhouse.llm.quality_rules import apply_quality_rules, fit_ngram_model
from tierhouse.llm.words import TokenizedTexts

METHODS = [
    pytest.param(fit_ngram_model, apply_quality_rules, "probability", id="n-grams"),
    pytest.param(fit_quality_model, score_quality, "score", id="kernel"),
]


@pytest.mark.parametrize(("fit", "apply", "column"), METHODS)
def test_model_fit_on_dirty_labels_scores_unseen_and_edge_case_docs(
    spark, fit, apply, column
):
    docs, labels = make_labelled_documents(spark, 300, seed=1)
    edge_docs = documents(spark, EDGE_CASE_TEXTS * 2, ids=[None, *range(900, 909)] * 2)
    dirty_labels = spark.sql(
        "VALUES (NULL, 0), (900, NULL), (901, 7), (1, 1), (5000, 0)"
    )
    model = fit(
        *map(with_clashing_columns, (docs.union(edge_docs), labels.union(dirty_labels)))
    )

    scored = collect_rows(apply(make_labelled_documents(spark, 200, seed=2)[0], model))
    assert (
        np.mean([(row[column] - (row["doc_id"] % 5 > 0)) ** 2 for row in scored]) < 0.01
    )
    probs = [
        row[column]
        for row in collect_rows(apply(with_clashing_columns(edge_docs), model))
    ]
    assert all(0 <= prob <= 1 for prob in probs)
    assert probs[:10] == pytest.approx([probs[11], *probs[11:]])
    assert apply(edge_docs.limit(0), model).collect() == []

    generator = TextGenerator(3)
    text_with_noisy_tail = generator.text(50) + " " + " | ".join(generator.words(3000))
    assert apply(documents(spark, [text_with_noisy_tail]), model).first()[column] < 0.7


@pytest.mark.parametrize(("fit", "apply", "column"), METHODS)
@pytest.mark.parametrize(
    ("known", "expected"), [("false", 1), ("quality = 0", 0), ("doc_id < 2", None)]
)
def test_scores_are_valid_with_few_or_no_labels(
    spark, fit, apply, column, known, expected
):
    docs, labels = make_labelled_documents(spark, 10, seed=1)
    for row in apply(docs, fit(docs, labels.filter(known))).collect():
        assert 0 <= row[column] <= 1
        assert expected is None or row[column] == pytest.approx(expected, abs=1e-6)


def test_rule_statistics_match_python_reference(spark):
    generator = TextGenerator(4, "a b")
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generator.text(count) for count in (*range(30), 20_000)),
        *(" ".join(distinct_words[:count]) for count in (49, 50)),
        *(" ".join(distinct_words + ["again"] * count) for count in (50, 51)),
    ]
    docs, labels = make_labelled_documents(spark, 0, seed=0)
    for row in collect_rows(
        apply_quality_rules(documents(spark, texts), fit_ngram_model(docs, labels))
    ):
        text = row["text"] or ""
        words = words_of(text)
        lines = list(filter(words_of, text.split("\n")))
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeats = {
            i + n
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for n in range(3)
        }
        failed = len(words) < 50 or 2 * len(repeats) > len(words)
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeats)
        assert (row["base_failed"], row["kept"]) == (failed, not failed)


def test_rules_match_sql_reference_and_corpus_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    verdicts = queries.quality_verdicts(spark, data_dir)
    statistics = verdicts.drop("kept", "probability", "grade")
    assert_same_rows(statistics, run_duckdb_sql(data_dir, RULE_STATISTICS_SQL))
    passed = collect_by_id(verdicts.filter("NOT base_failed"))
    labels = [row for row in read_table(data_dir, "labels") if row["doc_id"] in passed]
    assert (
        np.mean([passed[row["doc_id"]]["kept"] == row["quality"] for row in labels])
        > 0.99
    )


def test_classifier_predicts_held_out_corpus_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = collect_by_id(queries.quality_scores(spark, data_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 4 == 2) for n, row in scores.items()
    )
    labels = [
        row
        for row in read_table(data_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scores[row["doc_id"]]["predicted"] == row["quality"] for row in labels]
        )
        > 0.97
    )


def test_summed_normal_equations_are_independent_of_partitioning(spark, request):
    docs, labels = make_labelled_documents(spark, 100, seed=5)
    baseline_model = fit_quality_model(docs.coalesce(1), labels)
    request.getfixturevalue("as_if_large")
    distributed_model = fit_quality_model(docs, labels)
    texts = pa.array(EDGE_CASE_TEXTS)
    assert np.allclose(baseline_model.weights, distributed_model.weights, atol=1e-6)
    assert np.allclose(
        baseline_model.probabilities(texts), distributed_model.probabilities(texts)
    )


@pytest.mark.parametrize("stretch", [4, 1000])
def test_ngram_features_are_square_roots_of_relative_frequencies(monkeypatch, stretch):
    monkeypatch.setattr(quality_rules, "SLICE_BYTES", stretch)
    texts = ["ab ab é ab", "", "x"]
    _, values, offsets = quality_rules.NgramFeatures().of(
        TokenizedTexts(pa.array(texts))
    )
    for text, row in zip(texts, np.split(values, offsets[1:-1])):
        words, chars = words_of(text), text + "\n"
        counts = Counter(
            [*words, *zip(words, words[1:]), *zip(chars, chars[1:], chars[2:])]
        )
        assert sorted(row**2 * counts.total()) == pytest.approx(sorted(counts.values()))


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 3))
    features = FourierFeatures.around(np.ones(3), np.full(3, 2.0), 20_000, seed=0).of(
        points
    )[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert np.allclose(features @ features.T, np.exp(-squared_distances / 8), atol=0.03)


def test_isotonic_and_sigmoid_calibration():
    scores, probs = fit_isotonic(
        np.arange(4.0), np.array([0, 3, 0, 2]), np.array([2, 3, 1, 2])
    )
    assert (scores.tolist(), probs.tolist()) == ([0, 1.25, 3], [0, 0.75, 1])
    margins = np.linspace(-3, 3, 50_000)
    draws = np.random.default_rng(1).random(50_000)
    assert fit_sigmoid(margins, draws < sigmoid(2 * margins - 1)) == pytest.approx(
        (2, -1), abs=0.1
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 9000, 1, parts), "id", 50) for parts in (1, 7)
    )
    assert first.count() == 50
    assert_same_rows(first, second)
