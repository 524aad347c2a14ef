import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, create_df, settings
from tierhouse.llm.token_counts import (
    TokenFormat,
    count_tokens,
    count_tokens_at,
    list_token_files,
)

# This byte pattern also occurs across the boundary between two adjacent token IDs.
SEPARATOR_TOKEN_ID = 0x0101


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_finds_document_boundaries_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    rng, expected = np.random.default_rng(1), []
    mixed_lengths = [0, 0, 6, 7, 900, 13, *rng.integers(0, 30, 50)]
    lengths_by_file = {"a b%20.bin": mixed_lengths, "many": [0] * 5000, "none": []}
    for name, lengths in lengths_by_file.items():
        tokens = []
        for index, length in enumerate(map(int, lengths)):
            location = {
                "path": f"file:{tmp_path}/{name}",
                "document": index,
                "start": len(tokens),
            }
            expected.append({**location, "n_tokens": length, "terminated": True})
            tokens += [*rng.choice([0x0100, 0x0001], length), SEPARATOR_TOKEN_ID]
        np.array(tokens, dtype).tofile(tmp_path / name)
    files_df = list_token_files(spark, str(tmp_path))
    assert_same_rows(
        count_tokens(files_df, TokenFormat(SEPARATOR_TOKEN_ID, dtype), block_tokens),
        expected,
    )


@pytest.mark.parametrize(
    "folder", ["{}", "viewfs://tokens/mounted"], ids=["local", "spark_only"]
)
def test_counts_tokens_on_any_spark_readable_filesystem(spark, tmp_path, folder):
    token_bytes = np.array(
        [
            5,
            SEPARATOR_TOKEN_ID,
            SEPARATOR_TOKEN_ID,
            *[0x0100, 1] * 4,
            SEPARATOR_TOKEN_ID,
            5,
        ],
        "<u2",
    ).tobytes()
    for name, content in {
        "whole": token_bytes,
        "torn": token_bytes[:5],
        "empty": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    with settings(
        spark, {"fs.viewfs.mounttable.tokens.link./mounted": tmp_path.as_uri()}
    ):
        folder, token_format = folder.format(tmp_path), TokenFormat(SEPARATOR_TOKEN_ID)
        result = count_tokens_at(spark, folder, token_format, block_tokens=3).collect()
        assert count_tokens_at(spark, f"{folder}/empty", token_format).collect() == []
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in result) == [
        ("torn", 0, 0, 1, True),
        ("torn", 1, 2, 0, False),
        ("whole", 0, 0, 1, True),
        ("whole", 1, 2, 0, True),
        ("whole", 2, 3, 8, True),
        ("whole", 3, 12, 1, False),
    ]


def test_handles_truncated_files_and_invalid_or_duplicate_file_entries(spark, tmp_path):
    token_bytes = np.array([5, SEPARATOR_TOKEN_ID, 5, 5, 5], "<u2").tobytes()
    rows = [{"path": None, "length": 4}, {"path": "unsized"}]
    for name, content in {
        "open": token_bytes,
        "torn": token_bytes[:5],
        "bare": token_bytes[4:],
    }.items():
        (tmp_path / name).write_bytes(content)
        rows += 2 * [{"path": str(tmp_path / name), "length": len(content)}]
    files_df = with_clashing_columns(create_df(spark, rows, "path string, length long"))

    result = count_tokens(
        files_df, TokenFormat(SEPARATOR_TOKEN_ID), block_tokens=2
    ).collect()
    assert sorted((path.rpartition("/")[2], *rest) for path, *rest in result) == [
        ("bare", 0, 0, 3, False),
        ("open", 0, 0, 1, True),
        ("open", 1, 2, 3, False),
        ("torn", 0, 0, 1, True),
        ("torn", 1, 2, 0, False),
    ]
    assert count_tokens(files_df.limit(0), TokenFormat(SEPARATOR_TOKEN_ID)).count() == 0
