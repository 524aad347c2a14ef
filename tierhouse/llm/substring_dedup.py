"""Deduplicate passages across a corpus, using sliding windows of sentences and words.

Every span of a few consecutive sentences is hashed, and one shuffle groups identical spans. The
first occurrence, by document id and position, is kept. The sentences in all others are removed.

A long duplicate need not align with sentence boundaries, so fixed-size word windows are
deduplicated too. Shuffling a hash per word would cost many times the size of the text. Instead each
window selects a content-defined anchor (winnowing; Schleimer et al., 2003), and adjacent windows
with the same anchor form a segment. A segment that equals an earlier one is removed entirely.
Otherwise it can share a window only with a different segment that has the same anchor, and only
then are its windows hashed individually.

Each batch of documents flags its own duplicates before the shuffle. This limits skew: a passage
that occurs in a third of the corpus reaches its task once per batch, not once per document.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    get,
    isnotnull,
    lit,
    rank,
    sort_array,
    when,
)

from tierhouse.llm import arrays
from tierhouse.llm.batches import (
    Columns,
    map_batches,
    iter_text_slices,
    with_text_columns,
)
from tierhouse.llm.rows import pack_row, unpack_row
from tierhouse.llm.words import NEWLINE, TokenizedTexts
from tierhouse.operators.keyed import lookup_join

_SENTENCE_TERMINATORS = np.frombuffer(b".!?", np.uint8)
_CLOSING_PUNCTUATION = np.frombuffer(b"\"')]", np.uint8)
_MAX_ID = (1 << 63) - 1
# In an overlong sentence, about one in this many distinct words is a chunk boundary.
_WORDS_PER_PIECE = 8
_SPAN_SCHEMA = "key long, doc long, checksum int, span long, is_repeat boolean"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a repeated span is a duplicate rather than a coincidence.

    A span qualifies with ``sentences`` sentences and ``min_words`` words, which excludes
    "Yes. No. Why?". With ``enough_words`` it qualifies regardless of sentence count. A sentence
    longer than that would hide any duplicate within it, as in an unpunctuated transcript. It is
    split after each word flagged by ``is_chunk_boundary``, and its chunks count as sentences.

    Any ``window_words`` consecutive words also qualify, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    window_words: int = 51

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.enough_words, self.window_words)
            < 1
        ):
            raise ValueError("A span needs at least one sentence and one word")


def remove_repeated_passages(
    docs: DataFrame,
    rule: SpanRule = SpanRule(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in a sentence span or word window that occurred earlier in any document.

    Returns every row with its text cleaned, plus ``removed_spans`` (``start`` and exclusive ``end``
    of each removed passage, in code points of the original text) and ``removed_chars`` (their total
    length). Existing columns with these names are replaced; all others pass through.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` and an optional
    closing quote or bracket. Spans are compared by a 64-bit hash of their words, so whitespace
    between words is ignored. Texts of any length are searched in full, and may become empty.
    Null and empty texts are unchanged. Null ids sort last, and different texts with the same id are
    ordered by checksum. Rows with the same id and text count as one and are cleaned identically.
    """
    keyed_df = docs.select(
        pack_row(),
        col(text_column).alias("text"),
        coalesce(col(id_column).cast("long"), lit(_MAX_ID)).alias("doc"),
        F.hash(text_column).alias("checksum"),
    )
    sentence_spans = map_batches(
        keyed_df.select("text", "doc", "checksum"),
        partial(_hash_sentence_spans, rule),
        _SPAN_SCHEMA,
    )
    duplicate_spans = (
        sentence_spans.union(_window_spans(keyed_df, rule.window_words, text_column))
        .withColumn("is_repeat", _is_repeat("key"))
        .filter("is_repeat")
        .groupBy("doc", "checksum")
        .agg(sort_array(collect_set("span")).alias("cuts"))
    )
    text = col("row")[text_column]
    cleaned_df = with_text_columns(
        lookup_join(keyed_df.drop("text"), duplicate_spans, ["doc", "checksum"]),
        [when(isnotnull("cuts"), text), "cuts"],
        _remove_spans_batch,
        "cleaned string, removed_spans array<struct<start: int, end: int>>, removed_chars long",
    )
    removal_columns = {name: col(name) for name in ("removed_spans", "removed_chars")}
    return unpack_row(
        cleaned_df, {text_column: coalesce("cleaned", text), **removal_columns}
    )


def is_chunk_boundary(words: TokenizedTexts) -> np.ndarray:
    """Flag words that end a chunk. This depends only on the word, so copies split identically."""
    return words.hashes % _WORDS_PER_PIECE == 0


def _is_repeat(*keys: str) -> Column:
    """Check whether a span was flagged in its batch, or follows another with the same keys."""
    window = Window.partitionBy(*keys).orderBy("doc", "checksum", "span")
    return col("is_repeat") | (rank().over(window) > 1)


def _window_spans(keyed_df: DataFrame, size: int, text_column: str) -> DataFrame:
    """Return fully duplicated segments, and the windows of segments that may match in part."""
    segments = map_batches(
        keyed_df.select("text", "doc", "checksum"),
        partial(_hash_segments, size),
        f"{_SPAN_SCHEMA}, anchor long, is_shared boolean",
    )
    anchor_window = Window.partitionBy("anchor")
    has_multiple_keys = F.min("key").over(anchor_window) != F.max("key").over(
        anchor_window
    )
    flagged_df = (
        segments.withColumn(
            "is_shared", F.max("is_shared").over(anchor_window) | has_multiple_keys
        )
        .withColumn("is_repeat", _is_repeat("anchor", "key"))
        .filter("is_repeat OR is_shared")
        .groupBy("doc", "checksum")
        .agg(
            collect_set(when(col("is_repeat"), col("span"))).alias("repeated"),
            collect_set(when(~col("is_repeat"), col("span"))).alias("shared"),
        )
    )
    # The array stops Spark from pruning the row's fields, so this join and the span removal join
    # can reuse one shuffle of the texts. A text without a shared segment becomes null.
    text = get(array("row"), when(F.size("shared") > 0, 0))[text_column].alias("text")
    candidates_df = lookup_join(
        keyed_df.drop("text"), flagged_df, ["doc", "checksum"], "inner"
    )
    return map_batches(
        candidates_df.select(text, "doc", "checksum", "repeated", "shared"),
        partial(_hash_windows, size),
        _SPAN_SCHEMA,
    )


def _hash_sentence_spans(
    rule: SpanRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the hashed sentence spans of each batch."""
    for batch in batches:
        texts = batch["text"]
        results = [
            _find_sentence_spans(TokenizedTexts(texts[part]), rule, part.start)
            for part in iter_text_slices(texts)
        ]
        yield _mark_batch_duplicates(batch, *map(np.concatenate, zip(*results)))


def _hash_segments(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each batch's segments. To avoid skew, only one per anchor is partitioned by it."""
    for batch in batches:
        texts = batch["text"]
        results = [
            _find_anchor_segments(TokenizedTexts(texts[part]), size, part.start)
            for part in iter_text_slices(texts)
        ]
        anchors, keys, rows, spans = map(np.concatenate, zip(*results))
        keys, doc_ids, checksums, spans, is_repeat = _mark_batch_duplicates(
            batch, keys, rows, spans
        )

        first_seen = np.flatnonzero(~is_repeat)
        unique_anchors = np.unique_all(anchors[first_seen])
        is_shared = np.zeros(len(keys), bool)
        is_shared[first_seen] = (
            unique_anchors.counts[unique_anchors.inverse_indices] > 1
        )
        anchors = keys.copy()
        anchors[first_seen[unique_anchors.indices]] = unique_anchors.values.view(
            np.int64
        )

        # Repetitive text has a segment per word, so merge adjacent duplicates before the shuffle.
        run_offsets = arrays.run_offsets(
            np.where(is_repeat, ~rows, np.arange(len(rows)))
        )
        first, last = run_offsets[:-1], run_offsets[1:] - 1
        spans[first] = spans[first] >> 32 << 32 | spans[last] & 0xFFFFFFFF
        columns = keys, doc_ids, checksums, spans, is_repeat, anchors, is_shared
        yield [column[first] for column in columns]


def _hash_windows(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the ``repeated`` segments unchanged, and hash every window of the ``shared`` ones."""
    for batch in (
        full_batch[part]
        for full_batch in batches
        for part in iter_text_slices(full_batch["text"])
    ):
        rows, spans = _flatten_lists(batch["repeated"])
        doc_ids = batch["doc"].to_numpy()[rows]
        checksums = batch["checksum"].to_numpy()[rows]
        keys = arrays.hash64(arrays.hash64(doc_ids) + spans.view(np.uint64))
        yield keys.view(np.int64), doc_ids, checksums, spans, np.ones(len(spans), bool)

        rows, spans = _flatten_lists(batch["shared"])
        texts = batch["text"].cast(pa.binary()).to_pylist()
        ranges = zip(
            rows.tolist(), (spans >> 32).tolist(), (spans & 0xFFFFFFFF).tolist()
        )
        words = TokenizedTexts(
            pa.array([texts[row][start:end] for row, start, end in ranges], pa.binary())
        )
        starts, keys = words.ngrams(size)
        segment_ids = words.text_of[starts]
        offsets = spans[segment_ids] >> 32
        windows = _byte_spans(words, starts, starts + size) + (offsets << 32 | offsets)
        yield _mark_batch_duplicates(batch, keys, rows[segment_ids], windows)


def _flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of each element of a list column."""
    counts = lists.value_lengths().to_numpy()
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy()


def _mark_batch_duplicates(
    batch: pa.RecordBatch, keys: np.ndarray, rows: np.ndarray, spans: np.ndarray
) -> Columns:
    """Return a batch's spans, flagging in-batch duplicates and salting their keys to avoid skew."""
    doc_ids = batch["doc"].to_numpy()
    checksums = batch["checksum"].to_numpy()
    _, doc_ranks = np.unique(
        np.column_stack([doc_ids, checksums]), axis=0, return_inverse=True
    )
    order = np.argsort(keys)
    positions = (doc_ranks.ravel()[rows] << 32 | spans >> 32)[order]
    runs = arrays.run_offsets(keys[order])
    is_repeat = np.empty(len(keys), bool)
    is_repeat[order] = positions > np.repeat(
        np.minimum.reduceat(positions, runs[:-1]), np.diff(runs)
    )
    keys[is_repeat] = arrays.hash64(
        arrays.hash64(doc_ids[rows[is_repeat]]) + keys[is_repeat]
    )
    return keys.view(np.int64), doc_ids[rows], checksums[rows], spans, is_repeat


def _find_anchor_segments(words: TokenizedTexts, size: int, row_offset: int) -> Columns:
    """Return the anchor, hash, row and byte span of each run of windows with the same anchor.

    A window's anchor is its first minimum-hash n-gram, where n is half the window size. Identical
    windows select identical anchors, so they lie in different segments with equal anchor hashes.
    """
    anchor_size = (size + 1) // 2
    ngram_starts, anchors = words.ngrams(anchor_size)
    num_candidates, width = size - anchor_size + 1, 1
    minima = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    while step := min(width, num_candidates - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    text_ids = words.text_of[ngram_starts]
    windows = np.flatnonzero(text_ids[: len(minima)] == text_ids[num_candidates - 1 :])
    anchor_indices = minima[windows].view(np.int64) & 0xFFFFFFFF
    runs = arrays.run_offsets(anchor_indices)
    starts = ngram_starts[windows[runs[:-1]]]
    counts = np.diff(runs) + size - 1
    keys = arrays.sequence_hashes(words.hashes, starts, counts)
    spans = _byte_spans(words, starts, starts + counts)
    return (
        anchors[anchor_indices[runs[:-1]]],
        keys,
        row_offset + words.text_of[starts],
        spans,
    )


def _byte_spans(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Convert word ranges to packed byte spans (start << 32 | end) relative to their texts."""
    text_offsets = words.byte_offsets[words.text_of[starts]]
    return (words.starts[starts] - text_offsets) << 32 | (
        words.ends[stops - 1] - text_offsets
    )


def _find_sentence_spans(
    words: TokenizedTexts, rule: SpanRule, row_offset: int
) -> Columns:
    """Return the hash, row and byte span (start << 32 | end) of the shortest qualifying spans.

    One span starts and one ends at each sentence. Together they cover any longer span exactly.
    """
    bounds = _sentence_bounds(words, rule.enough_words)
    sentence_ids = np.arange(len(bounds) - 1)
    forward_stops = _shortest_span_ends(bounds, rule)
    backward_starts = len(sentence_ids) - _shortest_span_ends(-bounds[::-1], rule)[::-1]
    is_new = forward_stops[backward_starts.clip(0)] != sentence_ids + 1
    starts = np.concatenate([sentence_ids, backward_starts[is_new]])
    stops = np.concatenate([forward_stops, sentence_ids[is_new] + 1])

    text_ids = words.text_of[bounds[:-1]]
    is_valid = (starts >= 0) & (stops <= len(sentence_ids))
    is_valid[is_valid] = text_ids[starts[is_valid]] == text_ids[stops[is_valid] - 1]
    starts, stops = starts[is_valid], stops[is_valid]

    sentence_hashes = arrays.sequence_hashes(words.hashes, bounds[:-1], np.diff(bounds))
    keys = arrays.sequence_hashes(sentence_hashes, starts, stops - starts)
    return (
        keys,
        row_offset + text_ids[starts],
        _byte_spans(words, bounds[starts], bounds[stops]),
    )


def _sentence_bounds(words: TokenizedTexts, max_words: int) -> np.ndarray:
    """Return the word offsets of sentences, splitting those over ``max_words`` into chunks."""
    last_bytes = words.data[words.ends - 1]
    last_bytes = np.where(
        np.isin(last_bytes, _CLOSING_PUNCTUATION),
        words.data[words.ends - 2],
        last_bytes,
    )
    is_boundary = np.append(True, np.isin(last_bytes, _SENTENCE_TERMINATORS))
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == NEWLINE))
    ] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary[1:] |= np.repeat(lengths > max_words, lengths) & is_chunk_boundary(
        words
    )
    return np.flatnonzero(is_boundary)


def _shortest_span_ends(bounds: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the exclusive end index of the shortest qualifying span starting at each sentence."""
    min_words_ends = np.searchsorted(bounds, bounds[:-1] + rule.min_words)
    enough_words_ends = np.searchsorted(bounds, bounds[:-1] + rule.enough_words)
    min_sentences_ends = np.arange(len(bounds) - 1) + rule.sentences
    return np.minimum(np.maximum(min_sentences_ends, min_words_ends), enough_words_ends)


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> Columns:
    results = [
        (None, [], 0) if text is None else _remove_spans(text, spans.values.to_numpy())
        for text, spans in zip(texts.cast(pa.binary()).to_pylist(), cuts)
    ]
    return list(map(list, zip(*results)))


def _remove_spans(
    text: bytes, spans: np.ndarray
) -> tuple[str, list[tuple[int, int]], int]:
    """Merge and remove sorted spans. Return the text, the removed ranges and their total length."""
    bounds: list[int] = []
    for start, end in zip((spans >> 32).tolist(), (spans & 0xFFFFFFFF).tolist()):
        if bounds and not text[bounds[-1] : start].strip():
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += [start, end]
    fragments = [
        text[start:end] for start, end in itertools.pairwise([0, *bounds, len(text)])
    ]
    offsets = list(
        itertools.accumulate(
            len(fragment.decode(errors="replace")) for fragment in fragments
        )
    )
    removed = list(zip(offsets[0::2], offsets[1::2]))
    return (
        _join_fragments(fragments[0::2]),
        removed,
        sum(end - start for start, end in removed),
    )


def _join_fragments(fragments: list[bytes]) -> str:
    """Join fragments, keeping the whitespace from the side of each gap with more line breaks."""
    parts, prev_trailing = [], None
    for index, fragment in enumerate(fragments):
        if body := fragment.strip():
            leading, _, trailing = fragment.partition(body)
            if prev_trailing is not None:
                parts.append(
                    max(prev_trailing, leading, key=lambda space: space.count(b"\n"))
                )
            elif index == 0:
                parts.append(leading)
            parts.append(body + trailing if index == len(fragments) - 1 else body)
            prev_trailing = trailing
    return b"".join(parts).decode(errors="replace")
