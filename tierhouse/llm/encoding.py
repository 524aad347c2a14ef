"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tierhouse.llm import arrays
from tierhouse.llm.batches import decode_texts, iter_text_slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# When a worker's word cache exceeds this size, all but the current lookup's words are evicted.
_MEMORY_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 13
_PROBE_TEXT = "It's  a\tsmall\n\nprobe: 12 34 café ..."


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition, which is passed to tasks so they do not need the file."""
    return Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_text(
        encoding="utf-8"
    )


def encode(
    texts: pa.Array, definition: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize each text and append ``end_id``; return values and offsets. Nulls count as empty."""
    ids, offsets = _get_encoder(definition).encode(texts.fill_null(""))
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class _TextEncoder:
    """Encoder that runs the tokenizer on whole texts."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [_encode_text(self._tokenizer, text) for text in decode_texts(texts)]
        return np.concatenate(ids), arrays.counts_to_offsets(list(map(len, ids)))


class _WordEncoder:
    """Encoder that caches token ids per distinct word, for tokenizers that discard whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Words never contain a newline, so a newline token can delimit the words in one call.
        tokenizer.add_special_tokens(["\n"])
        self._tokenizer = tokenizer
        self._separator = tokenizer.token_to_id("\n")
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        ids_by_word = self._look_up(dict_encoded.dictionary)
        ids, offsets = arrays.from_binary(
            ids_by_word.take(dict_encoded.indices), np.uint32
        )
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct ``words`` without building a hash table of the full cache."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        new_words = words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        ids = [
            self._ids_of_words(new_words[row_slice])
            for row_slice in iter_text_slices(new_words, _BYTES_PER_CALL)
        ]
        new_entries = pa.table(
            {"word": new_words, "ids": pa.chunked_array(ids, pa.binary())}
        ).combine_chunks()
        batch_entries = pa.concat_tables([cache_hits, new_entries])
        is_cache_full = self._known.nbytes > _MEMORY_BYTES
        self._known = (
            batch_entries
            if is_cache_full
            else pa.concat_tables([self._known, new_entries])
        )
        return (
            batch_entries["ids"]
            .combine_chunks()
            .take(pc.index_in(words, batch_entries["word"]))
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        lines = pc.binary_join_element_wise(words, "\n", "")
        text = arrays.from_binary(lines, np.uint8)[0].tobytes().decode(errors="replace")
        ids = _encode_text(self._tokenizer, text)
        word_ends = np.flatnonzero(ids == self._separator)
        return arrays.to_binary(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    per_word_ids = np.concatenate(
        [_encode_text(tokenizer, word) for word in _PROBE_TEXT.split()]
    )
    probe_texts = [
        _PROBE_TEXT,
        *(separator.join(_PROBE_TEXT.split()) for separator in " \t\n\v\f\r"),
    ]
    ignores_whitespace = all(
        np.array_equal(_encode_text(tokenizer, text), per_word_ids)
        for text in probe_texts
    )
    return _WordEncoder(tokenizer) if ignores_whitespace else _TextEncoder(tokenizer)


def _encode_text(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32
    )
