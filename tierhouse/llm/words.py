"""Vectorized splitting and hashing of words and lines, operating on UTF-8 bytes.

A word is a run of characters other than ASCII whitespace. A null text has no words.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from tierhouse.llm import arrays
from tierhouse.llm.batches import decode_texts

NEWLINE = ord("\n")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text using built-in Spark functions."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


class TokenizedTexts:
    """A text column stored as one byte array, with a newline after each text.

    ``starts`` and ``ends`` are the word boundaries in ``data``. ``byte_offsets`` gives each text's
    byte range, and ``offsets`` its word range.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts.cast(pa.binary()).fill_null(b"")
        terminated = pc.binary_join_element_wise(self._texts, b"\n", b"")
        self.data, self.byte_offsets = arrays.from_binary(terminated, np.uint8)
        self.in_word = (self.data != ord(" ")) & ~self.between("\t", "\r")
        bounds = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._hash_spans(self.starts, self.ends)

    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of the newline-terminated texts, as values and offsets."""
        texts = [text + "\n" for text in decode_texts(self._texts)]
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return code_points, arrays.counts_to_offsets(list(map(len, texts)))

    def between(self, first: str, last: str) -> np.ndarray:
        """Return a mask of the bytes in the given inclusive ASCII range."""
        return self.data - np.uint8(ord(first)) <= ord(last) - ord(first)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of the given ASCII characters."""
        return np.logical_or.reduce([self.data == byte for byte in characters.encode()])

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return arrays.segment_sums(mask, self.byte_offsets, np.int32).astype(np.int64)

    def count_words(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return arrays.segment_sums(mask, self.offsets)

    def word_characters(self) -> np.ndarray:
        """Count the code points in the words of each text."""
        return self.count_bytes(self.in_word & (self.data & 0xC0 != 0x80))

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``size`` words within a text."""
        count = max(len(self.hashes) - size + 1, 0)
        combined = self.hashes[:count].copy()
        for step in range(1, size):
            combined *= arrays.GOLDEN_GAMMA
            combined += self.hashes[step : step + count]
        starts = np.flatnonzero(self.text_of[:count] == self.text_of[size - 1 :])
        return starts, arrays.hash64(combined[starts])

    def distinct_words(self) -> np.ndarray:
        """Count the distinct words in each text."""
        _, duplicates = _find_duplicate_pairs(self.hashes, self.text_of)
        return self.counts - np.bincount(
            self.text_of[duplicates], minlength=len(self.counts)
        )

    def repeated_words(self, size: int) -> np.ndarray:
        """Count the words in each text covered by a ``size``-word n-gram that repeats within it."""
        starts, hashes = self.ngrams(size)
        duplicates = starts[
            np.concatenate(_find_duplicate_pairs(hashes, self.text_of[starts]))
        ]
        is_covered = np.zeros(len(self.starts), bool)
        for step in range(size):
            is_covered[duplicates + step] = True
        return self.count_words(is_covered)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Count the non-blank lines in each text, and how many duplicate an earlier one."""
        ends = np.flatnonzero(self.data == NEWLINE)
        starts = np.append(0, ends + 1)[:-1]
        has_words = np.searchsorted(self.starts, starts) < np.searchsorted(
            self.starts, ends
        )
        starts, ends = starts[has_words], ends[has_words]
        text_ids = np.searchsorted(self.byte_offsets, starts, side="right") - 1
        _, duplicates = _find_duplicate_pairs(self._hash_spans(starts, ends), text_ids)
        num_texts = len(self.counts)
        return np.bincount(text_ids, minlength=num_texts), np.bincount(
            text_ids[duplicates], minlength=num_texts
        )

    def _hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash byte ranges, eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def read_uint64(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(stop - start, 8)]

        lengths = ends - starts
        hashes = arrays.hash64(read_uint64(starts, ends)) + lengths.view(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * arrays.concat_ranges(1, counts)
        blocks = read_uint64(
            np.repeat(starts[long_spans], counts) + offsets,
            np.repeat(ends[long_spans], counts),
        )
        block_hashes = arrays.hash64(
            blocks + offsets.view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        hashes[long_spans] += arrays.segment_sums(
            block_hashes, arrays.counts_to_offsets(counts), np.uint64
        )
        return hashes


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within a text: n occurrences give n - 1 pairs."""
    keys = hashes + text_ids.view(np.uint64) * arrays.GOLDEN_GAMMA
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]
