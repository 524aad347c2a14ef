import math
import re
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
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table, collect_rows
from tierhouse.llm import language_id, queries
from tierhouse.llm.language_id import fit_language_models, identify_language

SYLLABLES = {
    "north": "ka lo mi ren tu sa",
    "south": "ko la mi rin ta su",
    "east": "да не ко ли ст",
}


def corpus(spark, seed: int, docs_per_language: int, max_sentences: int):
    languages = list(SYLLABLES) * docs_per_language
    generators = (
        TextGenerator(seed + i, SYLLABLES[lang]) for i, lang in enumerate(languages)
    )
    texts = [
        generator.text(1 + i % max_sentences) for i, generator in enumerate(generators)
    ]
    return documents(spark, texts, lang=languages)


@pytest.fixture(scope="module")
def models(spark):
    labelled_df = with_clashing_columns(corpus(spark, 0, 400, 8))
    return fit_language_models(labelled_df, false_rejections=0.02)


def test_entropies_match_reference_kneser_ney(spark):
    training_texts = ["Abab, cab!", "b a ccc"]
    text = "\0\0" + "cab az "
    padded_texts = ["\0\0abab cab ", "\0\0b a ccc "]
    ngram_counts = [
        Counter(
            padded[i : i + 3] for padded in padded_texts for i in range(len(padded) - 2)
        )
    ]
    ngram_counts += [Counter(ngram[1:] for ngram in ngram_counts[0])]
    ngram_counts += [Counter(ngram[1:] for ngram in ngram_counts[1])]

    def probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        counts = ngram_counts[3 - len(ngram)]
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        lower_order_prob = probability(ngram[1:])
        smoothed_count = (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        return (
            smoothed_count / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    fitted = fit_language_models(
        documents(spark, training_texts, lang=["x", "x"]), order=3
    )
    entropies, lengths = fitted.entropies(pa.array(["CAB 12 az"]))
    assert lengths.tolist() == [7]
    neg_log_probs = [-math.log(probability(text[i : i + 3])) for i in range(7)]
    assert entropies[0, 0] == pytest.approx(np.mean(neg_log_probs))


def test_classifies_unseen_texts_with_low_rejection_rate(spark, models):
    result = (
        identify_language(corpus(spark, 9000, 200, 8), models).toArrow().to_pandas()
    )
    assert (result.best_language == result.lang).mean() > 0.99
    assert (result.language == "und").mean() < 0.08
    assert result.confidence.between(1 / 3, 1).all()


def test_rejects_unknown_language_and_scores_long_text_in_full(spark, models):
    long_text = TextGenerator(1, SYLLABLES["north"]).text(3000) + TextGenerator(
        1, SYLLABLES["south"]
    ).text(30_000)
    docs = documents(spark, [TextGenerator(1, "pfe zwi ka qu").text(), long_text])
    result = collect_by_id(identify_language(docs, models))
    assert (result[0]["language"], result[1]["best_language"]) == ("und", "south")
    assert result[0]["best_language"] in SYLLABLES


def test_only_texts_without_letters_have_no_best_language(spark, models):
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "́", "one"], ids=[None] * 12)
    )
    for row in collect_rows(identify_language(docs, models)):
        if any(map(str.isalpha, row["text"] or "")):
            assert row["best_language"] in SYLLABLES
        else:
            assert (row["language"], row["confidence"], row["cross_entropy"]) == (
                "und",
                0,
                None,
            )
    assert identify_language(docs.limit(0), models).collect() == []


def test_breaks_ties_alphabetically_and_ignores_invalid_training_rows(spark):
    tied_df = documents(spark, ["same", "same"], lang=["b", "a"])
    row = identify_language(tied_df, fit_language_models(tied_df)).first()
    assert (row.language, row.confidence) == ("a", pytest.approx(0.5))
    invalid_df = documents(spark, [None, "12", "text"], lang=["a", "b", None])
    assert (
        identify_language(tied_df, fit_language_models(invalid_df)).first().language
        == "und"
    )
    assert not fit_language_models(invalid_df.limit(0)).models


def test_exceeding_max_ngrams_retains_all_ngrams(spark):
    """``max_ngrams`` only controls where the models are stored; no text or n-gram is dropped."""
    fitted = fit_language_models(corpus(spark, 0, 100, 2), max_ngrams=1500)
    assert list(fitted.models) == sorted(SYLLABLES)
    expected = set()
    for row in collect_rows(corpus(spark, 0, 100, 2)):
        text = "\0" * 4 + " ".join(re.findall(r"[^\W\d_]+", row["text"].lower())) + " "
        expected |= {(row["lang"], text[i : i + 5]) for i in range(len(text) - 4)}
    ngram_rows = collect_rows(fitted.models.values.filter("length(part) = 20"))
    actual = {
        (lang, row["part"].decode("utf-32-le"))
        for row in ngram_rows
        for lang, _ in row["value"]
    }
    assert len(expected) > 1500
    assert actual == expected


def test_table_backed_models_match_in_memory_models(spark):
    labelled_df = corpus(spark, 0, 30, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        TextGenerator(1, "pfe zwi").text(),
        *2 * [TextGenerator(1, SYLLABLES["east"]).text()],
    ]
    docs = with_clashing_columns(documents(spark, texts))
    table_backed = fit_language_models(labelled_df, order=3, max_ngrams=100)
    in_memory = fit_language_models(labelled_df, order=3)
    assert table_backed.tolerance == pytest.approx(in_memory.tolerance)
    assert_same_rows(
        identify_language(docs, table_backed), identify_language(docs, in_memory)
    )


def test_calibrates_thresholds_on_all_distinct_texts(spark):
    labelled_df = corpus(spark, 0, 30, 4)
    scores = []
    for fold_filter in ("xxhash64(text) < 0", "xxhash64(text) >= 0"):
        fold_models = fit_language_models(labelled_df.filter(f"NOT {fold_filter}"))
        for row in collect_rows(
            labelled_df.filter(fold_filter).select("text", "lang").distinct()
        ):
            [entropies], [length] = fold_models.entropies(pa.array([row["text"]]))
            scores.append(
                (row["lang"], entropies[sorted(SYLLABLES).index(row["lang"])], length)
            )
    medians = {
        lang: np.median([row[1] for row in scores if row[0] == lang])
        for lang in SYLLABLES
    }
    excess = [
        (entropy - medians[lang]) * language_id._length_weights(length)
        for lang, entropy, length in scores
    ]

    fitted = fit_language_models(labelled_df, false_rejections=0.05)
    assert fitted.typical == pytest.approx(medians, abs=1e-4)
    assert fitted.tolerance == pytest.approx(
        np.quantile(excess, 0.95, method="higher"), abs=3e-3
    )


def test_predicts_language_of_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    result = collect_by_id(queries.document_languages(spark, sf_dir))
    is_correct = []
    for doc in read_table(sf_dir, "documents"):
        row = result[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0)
        is_correct += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert np.mean(is_correct) > 0.98


def test_entropy_is_independent_of_slice_size(models, monkeypatch):
    texts = pa.array([TextGenerator(1).text(30), None, TextGenerator(2).text()])
    entropies, lengths = models.entropies(texts)
    monkeypatch.setattr(language_id, "_SLICE_BYTES", 50)
    sliced_entropies, sliced_lengths = models.entropies(texts)
    assert np.allclose(sliced_entropies, entropies)
    assert sliced_lengths.tolist() == lengths.tolist()
