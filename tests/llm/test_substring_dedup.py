import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_rows, settings
from tierhouse.llm.substring_dedup import (
    SpanRule,
    is_chunk_boundary,
    remove_repeated_passages,
)
from tierhouse.llm.words import TokenizedTexts


def split_sentences(text: str | None) -> list[tuple[str, ...]]:
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append([])
        for word in words_of(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?\Z""", word):
                sentences.append([])
    return [tuple(sentence) for sentence in sentences if sentence]


def chunk_sentence(sentence: tuple[str, ...], rule: SpanRule) -> list[tuple[str, ...]]:
    chunks = [()]
    for word in sentence:
        chunks[-1] += (word,)
        if (
            len(sentence) > rule.enough_words
            and is_chunk_boundary(TokenizedTexts(pa.array([word])))[0]
        ):
            chunks.append(())
    return list(filter(None, chunks))


def find_duplicate_word_indices(
    texts: list[str | None], window_size: int
) -> list[set[int]]:
    """Return, for each text, the indices of words covered by a previously seen window."""
    seen, results = set(), []
    for words in map(words_of, texts):
        results.append(set())
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                results[-1].update(range(start, start + window_size))
            seen.add(window)
    return results


def brute_force_substring_dedup(
    texts: list[str | None], rule: SpanRule
) -> list[list[str]]:
    """Deduplicate by comparing every sentence span and word window with all earlier ones."""
    seen, results = set(), []
    for text, dup_indices in zip(
        texts, find_duplicate_word_indices(texts, rule.window_words)
    ):
        chunks = [
            chunk
            for sentence in split_sentences(text)
            for chunk in chunk_sentence(sentence, rule)
        ]
        removed = set()
        for start in range(len(chunks)):
            for stop in range(start + 1, len(chunks) + 1):
                span = tuple(chunks[start:stop])
                word_count = sum(map(len, span))
                is_long = len(span) >= rule.sentences and word_count >= rule.min_words
                if (is_long or word_count >= rule.enough_words) and span in seen:
                    removed.update(range(start, stop))
                seen.add(span)
        words = enumerate((n, word) for n, chunk in enumerate(chunks) for word in chunk)
        remaining_words = (
            word for i, (n, word) in words if n not in removed and i not in dup_indices
        )
        results.append(list(remaining_words))
    return results


@pytest.mark.parametrize(
    ("rule", "batch"), [(SpanRule(), 10000), (SpanRule(2, 1, 12), 7)]
)
def test_removed_spans_match_brute_force(spark, rule, batch):
    generator = TextGenerator(1)
    sentences = [
        *map(generator.sentence, (1, 1, 2, 5, 9, 12, 18, 33)),
        'Said "no."',
        "End",
    ]
    texts = [
        "".join(
            generator.choice(sentences) + generator.choice([" ", "\n", "\t "])
            for _ in range(count)
        )
        for count in generator.choices(range(12), k=120)
    ] + EDGE_CASE_TEXTS
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}):
        result = collect_by_id(
            remove_repeated_passages(documents(spark, texts).repartition(3), rule)
        )

    assert [
        words_of(result[n]["text"]) for n in range(len(texts))
    ] == brute_force_substring_dedup(texts, rule)
    for doc_id, text in enumerate(texts):
        spans = result[doc_id]["removed_spans"]
        assert result[doc_id]["removed_chars"] == sum(
            span["end"] - span["start"] for span in spans
        )
        for span in reversed(spans):
            text = text[: span["start"]] + text[span["end"] :]
        assert words_of(text) == words_of(result[doc_id]["text"])
        assert spans or text == result[doc_id]["text"]


def test_removes_passage_at_end_of_long_text_and_preserves_line_breaks(spark):
    generator = TextGenerator(2)
    passage = generator.sentence(55)
    long_text = generator.text(20_000)
    texts = [
        f"{long_text} {passage}\n\nLast.",
        f"First.\n{passage}",
        passage,
        f"{passage} Rest.\n",
    ]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, texts, ids=[4, -1, 5, 6]))
    )
    expected = [f"{long_text}\n\nLast.", texts[1], "", "Rest.\n"]
    assert [result[doc_id]["text"] for doc_id in (4, -1, 5, 6)] == expected


def test_detects_duplicate_passage_without_punctuation(spark):
    generator = TextGenerator(4)
    passage = generator.words(200)
    filler = [
        [f"{word}{doc_id}" for word in generator.words(100)] for doc_id in range(3)
    ]
    texts = [
        filler[0][:7] + passage + filler[0][7:],
        filler[1][:60] + passage + filler[1][60:],
        filler[2],
    ]
    result = collect_by_id(
        remove_repeated_passages(documents(spark, list(map(" ".join, texts))))
    )

    assert [result[doc_id]["removed_chars"] for doc_id in (0, 2)] == [0, 0]
    remaining_words = words_of(result[1]["text"])
    assert [word for word in remaining_words if word not in passage] == filler[1]
    assert len(remaining_words) < len(filler[1]) + len(passage) / 5


@pytest.mark.parametrize("batch", [10000, 1])
def test_fully_removes_passage_starting_and_ending_mid_sentence(spark, batch):
    generator = TextGenerator(5)
    texts = []
    expected = []
    for length in range(50, 71):
        passage = [f"{word}é" for word in generator.words(length)]
        passage[24] += "."
        passage[-25] += "."
        for copy_index in range(3):
            prefix = [f"a{len(texts)}"] * generator.randint(1, 4)
            suffix = [f"z{len(texts)}."]
            texts.append(generator.choice(" \t").join(prefix + passage + suffix))
            expected.append(
                prefix + ([] if copy_index and length > 50 else passage) + suffix
            )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}):
        result = collect_by_id(
            remove_repeated_passages(documents(spark, texts).repartition(3))
        )
    assert [words_of(result[n]["text"]) for n in range(len(texts))] == expected


@pytest.mark.parametrize(("size", "batch"), [(51, 10000), (51, 5), (8, 5), (1, 10000)])
def test_dedup_of_overlapping_excerpts_matches_brute_force(spark, size, batch):
    generator = TextGenerator(6)
    rule = SpanRule(window_words=size)
    source = " ".join(
        generator.sentence(generator.randint(15, 30)) for _ in range(40)
    ).split()
    texts = [
        " ".join(
            generator.words(n % 40)
            + source[start : start + 45 + n % 26]
            + generator.words(n % 7)
        )
        for n, start in enumerate(generator.choices(range(len(source)), k=150))
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}):
        result = collect_by_id(
            remove_repeated_passages(documents(spark, texts).repartition(3), rule)
        )
    assert [
        words_of(result[n]["text"]) for n in range(len(texts))
    ] == brute_force_substring_dedup(texts, rule)


@pytest.mark.parametrize("batch", [10000, 1])
def test_detects_repetitive_passage_without_chunk_boundaries(spark, batch):
    generator = TextGenerator(8)
    vocab = sorted(set(generator.words(30)))
    vocab = [
        word
        for word, is_boundary in zip(
            vocab, is_chunk_boundary(TokenizedTexts(pa.array(vocab)))
        )
        if not is_boundary
    ]
    # Synthetic low-entropy text: one repeated word, a repeating cycle, and two words in random order.
    passages = [vocab[:1] * 546, vocab[1:4] * 40, generator.choices(vocab[4:6], k=300)]
    texts = [
        " ".join([f"a{n}", *passage, f"z{n}"]) for n, passage in enumerate(passages * 2)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch)}):
        result = collect_by_id(remove_repeated_passages(documents(spark, texts)))

    assert [result[n]["text"] for n in (3, 4, 5)] == ["a3 z3", "a4 z4", "a5 z5"]
    assert [
        words_of(result[n]["text"]) for n in range(6)
    ] == brute_force_substring_dedup(texts, SpanRule())


def test_both_joins_reuse_one_document_shuffle(spark, tmp_path):
    documents(spark, [TextGenerator(7).text(20)] * 3).write.parquet(f"{tmp_path}/docs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
        result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange [row#" in plan


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = TextGenerator(3).text()
    docs = documents(
        spark, [text, text, text, text, "Own.", None], ids=[1, 1, None, 2, 2, None]
    )
    result = collect_rows(remove_repeated_passages(with_clashing_columns(docs)))
    expected = [(1, text), (1, text), (None, ""), (2, ""), (2, "Own."), (None, None)]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(expected)
    assert all(row["cuts"] == row["row"] == row["a.b"] == "own" for row in result)
    assert remove_repeated_passages(docs.limit(0)).count() == 0
    assert remove_repeated_passages(documents(spark, [None])).first().text is None
