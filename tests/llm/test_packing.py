import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table, collect_rows
from tierhouse.llm import encoding, queries
from tierhouse.llm.packing import best_fit_decreasing, pack_documents, with_phases


@pytest.fixture(scope="module")
def packing():
    return queries.default_packing_config()


def reference_token_ids(
    tokenizer_json: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def get_sequence_lengths(pieces: list[dict], window: int) -> list[int]:
    sequence_lengths = {}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths.get(piece["sequence_id"], 0)
        sequence_lengths[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


@pytest.mark.parametrize("window", [1, 10, 64])
def test_best_fit_decreasing_matches_linear_search(window):
    lengths = np.random.default_rng(window).integers(1, window + 1, 400)
    sequence_ids, offsets = best_fit_decreasing(lengths, window)
    free_space = {}
    for piece in np.argsort(-lengths, kind="stable"):
        best_fit = min(
            (space for space in free_space.values() if space >= lengths[piece]),
            default=window,
        )
        assert (
            free_space.get(sequence_ids[piece], window)
            == window - offsets[piece]
            == best_fit
        )
        free_space[sequence_ids[piece]] = best_fit - lengths[piece]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "_MEMORY_BYTES", 30_000)
    tokenizer_json = encoding.read_tokenizer(name)
    generator = TextGenerator(1)
    for _ in range(4):
        texts = [generator.text(100), *EDGE_CASE_TEXTS, "It's ΟΔΟΣ 12\r\n's"]
        token_ids, offsets = encoding.encode(pa.array(texts), tokenizer_json, end_id=1)
        actual = [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == reference_token_ids(tokenizer_json, texts)


def test_pieces_reconstruct_documents_regardless_of_partitioning(spark, packing):
    generator = TextGenerator(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        generator.text(3000),
        *(generator.text(n % 9) for n in range(200)),
    ]
    docs = with_clashing_columns(documents(spark, texts))
    small_config = replace(packing, window=64, pool_documents=50)
    pieces = collect_rows(pack_documents(docs, small_config))
    assert_same_rows(pack_documents(docs.repartition(5), small_config), pieces)

    get_sequence_lengths(pieces, 64)
    reconstructed = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(reconstructed[piece["doc_id"]])
        assert piece["length"] == min(64, piece["doc_tokens"] - piece["start"])
        reconstructed[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    assert reconstructed == reference_token_ids(packing.tokenizer, texts)


def test_packs_duplicate_rows_and_preserves_phase_order(spark, packing):
    docs = documents(spark, ["a", "a", "bb", "ccc"], ids=[1, 1, None, 0])
    pieces = pack_documents(docs, packing, phase=length("text")).orderBy(
        "sequence_id", "offset"
    )
    assert pieces.select("doc_id", "offset").collect() == [
        (1, 0),
        (1, 2),
        (None, 0),
        (0, 0),
    ]
    assert pack_documents(docs.limit(0), packing).count() == 0


def test_assigns_phases_across_files_in_part_number_order(spark, tmp_path):
    for part, ids in {
        99998: range(7),
        99999: range(7, 10),
        100000: range(10, 100),
    }.items():
        pq.write_table(
            pa.table({"id": list(ids)}), tmp_path / f"part-{part}.parquet", 8
        )
    df = spark.read.parquet(str(tmp_path))
    assert dict(with_phases(df, 4).collect()) == {n: n // 4 for n in range(100)}
    assert dict(with_phases(df, 8192).collect()) == {n: n // 10 for n in range(100)}


def test_packs_corpus_with_low_padding_overhead(spark, data_root, packing):
    sf_dir = str(data_root / "sf0.01")
    token_ids = reference_token_ids(
        packing.tokenizer, [row["text"] for row in read_table(sf_dir, "documents")]
    )
    pieces = collect_rows(queries.packed_pieces(spark, sf_dir))
    for piece in pieces:
        expected_ids = token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    sequence_lengths = get_sequence_lengths(pieces, 2048)
    assert (
        sum(sequence_lengths)
        == sum(map(len, token_ids))
        > 0.99 * 2048 * len(sequence_lengths)
    )
