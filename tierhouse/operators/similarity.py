"""An exact string similarity join for edit distances up to two, without comparing all pairs.

Only strings that share a block are compared, and block sizes are limited. The initial blocking
key is the group and length. Oversized blocks are refined with the pigeonhole filter of Li, Deng,
Wang and Feng, "Pass-Join" (VLDB 2011), using more segments for more selective blocks:

Split a string into five segments. Two edits affect at most two of them, so the other three appear
in the edited string, shifted by a bounded offset. Each choice of two edited segments therefore
defines a smaller block. The split points fall in the range where the block's strings differ,
which for the branches of a chain may be just a number. If a smaller block is still oversized, its
strings differ only in the edited segments, and those are split again.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode,
    expr,
    inline,
    levenshtein,
    lit,
    nullifzero,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tierhouse.functions.text import strip_common_affixes
from tierhouse.runtime import materialize, materialize_and_measure

MAX_EDITS = 2

_NUM_SEGMENTS = 5

# Spark's edit distance is quadratic, so longer strings have their common affixes stripped first.
_LONG_TEXT_THRESHOLD = 200


def find_similar_pairs(
    df: DataFrame, group_cols: Sequence[str], text_col: str, crowded_above: int = 256
) -> DataFrame:
    """Find the unordered pairs of distinct strings in each group that are within two edits.

    Returns the group columns, ``text_a``, ``text_b`` and ``edits``, one row per pair. An edit
    inserts, deletes or replaces one code point. ``crowded_above`` is the size above which a block
    is refined, and affects only performance.
    """
    distinct_texts = df.select(
        struct(*group_cols).alias("group"), col(text_col).alias("text")
    ).distinct()
    distinct_texts = materialize(
        distinct_texts.withColumn("letters", _letter_parity_mask())
    )
    initial_blocking = {
        "block": expr("xxhash64(group, length(text) - growth)"),
        "rest": col("text"),
    }
    # Each string is indexed at its own length and probes for strings up to two characters shorter.
    indexed, probes = (
        distinct_texts.withColumn("growth", explode(lit(length_diffs)))
        .filter("length(text) >= growth")
        .withColumns(initial_blocking)
        for length_diffs in ([0], list(range(MAX_EDITS + 1)))
    )

    pair_dfs = []
    while (
        oversized := materialize_and_measure(
            _find_oversized_blocks(indexed, crowded_above)
        )
    ).count:
        sides, blocks = (indexed, probes), oversized.join_side
        pair_dfs.append(
            _compare_within_blocks(
                *(side.join(blocks, "block", "left_anti") for side in sides)
            )
        )
        indexed = _refine_blocks(
            materialize(indexed.join(blocks, "block")), shifted=False
        )
        probes = _refine_blocks(materialize(probes.join(blocks, "block")), shifted=True)
    pairs = reduce(DataFrame.union, pair_dfs, _compare_within_blocks(indexed, probes))
    stripped = strip_common_affixes("text_a", "text_b")
    edits = coalesce(
        nullifzero(F.max("edits")), levenshtein(stripped[0], stripped[1], MAX_EDITS)
    )
    return (
        pairs.groupBy("group", "text_a", "text_b")
        .agg(edits.alias("edits"))
        .filter("edits > 0")
        .select("group.*", "text_a", "text_b", "edits")
    )


def _letter_parity_mask() -> Column:
    """Return a bitmask of the characters with odd counts. An edit flips at most two bits."""
    toggle_bit = "(bits, letter) -> bits ^ shiftleft(1L, ascii(letter))"
    return expr(f"aggregate(array_remove(split(text, ''), ''), 0L, {toggle_bit})")


def _find_oversized_blocks(indexed: DataFrame, max_block_size: int) -> DataFrame:
    """Return blocks to refine, with the common ``prefix`` length and varying ``width`` of ``rest``.

    Strings that vary in at most two positions all match each other, so splitting would not help.
    """

    def common_prefix_length(text_expr: str) -> Column:
        char_arrays = (
            split(agg_func(expr(text_expr)), "") for agg_func in (F.min, F.max)
        )
        return array_position(zip_with(*char_arrays, equal_null), False) - 1

    prefix_length = common_prefix_length("rest")
    suffix_length = common_prefix_length("reverse(rest)")
    width = F.max(F.length("rest")) - prefix_length - suffix_length
    return (
        indexed.groupBy("block")
        .agg(
            when(
                count("*") > max_block_size,
                struct(prefix_length.alias("prefix"), width.alias("width")),
            )
        )
        .toDF("block", "varying")
        .select("block", "varying.*")
        .filter(col("width") > MAX_EDITS)
    )


def _edit_patterns(length_diff: int, shifted: bool) -> list[tuple[int, int, int]]:
    """List each pair of edited segments with every possible shift of the segments between them.

    With one edit in each segment, the first shifts the middle by at most one position and the
    second must account for the remaining length difference. Two edits in one segment are covered
    by a pair of adjacent segments, which has no middle.
    """
    return [
        (first, second, shift)
        for first, second in itertools.combinations(range(_NUM_SEGMENTS), 2)
        for shift in (-1, 0, 1)
        if (
            abs(length_diff - shift) <= 1
            if shifted and second > first + 1
            else shift == 0
        )
    ]


def _refine_blocks(df: DataFrame, shifted: bool) -> DataFrame:
    """Hash the unedited segments of ``rest`` into ``block``; the edited ones become ``rest``."""
    patterns_sql = ", ".join(
        f"array({', '.join(f'struct{pattern}' for pattern in _edit_patterns(length_diff, shifted))})"
        for length_diff in range(MAX_EDITS + 1)
    )
    patterns = inline(expr(f"array({patterns_sql})[growth]")).alias(
        "first", "second", "shift"
    )

    length = F.length("rest")
    length_diff = col("growth")

    def segment_offset(segment: Column) -> Column:
        offset = (col("prefix") + col("width") * segment / _NUM_SEGMENTS).cast("int")
        return (
            when(segment == 0, 0)
            .when(segment == _NUM_SEGMENTS, length - length_diff)
            .otherwise(offset)
        )

    def extract_substring(start: str, stop: str) -> Column:
        return expr(f"substring(rest, {start} + 1, {stop} - {start})")

    first = col("first")
    second = col("second")
    shift = col("shift")
    boundaries = {
        "size": length,
        "first_start": segment_offset(first),
        "first_stop": segment_offset(first + 1) + shift,
        "second_start": segment_offset(second) + shift,
        "second_stop": segment_offset(second + 1) + length_diff,
    }
    unedited_segments = [
        extract_substring("0", "first_start"),
        extract_substring("first_stop", "second_start"),
        extract_substring("second_stop", "size"),
    ]
    edited_segments = [
        extract_substring("first_start", "first_stop"),
        extract_substring("second_start", "second_stop"),
    ]
    return (
        df.select("*", patterns)
        .withColumns(boundaries)
        .filter("first_start <= first_stop AND second_start <= second_stop")
        .select(
            "group",
            "text",
            "letters",
            "growth",
            xxhash64(
                "block", col("size") - length_diff, first, second, *unedited_segments
            ).alias("block"),
            concat(*edited_segments).alias("rest"),
        )
    )


def _compare_within_blocks(indexed: DataFrame, probes: DataFrame) -> DataFrame:
    """Return similar pairs within each block. Long candidates get a placeholder ``edits`` of 0."""
    left = indexed.selectExpr("block", "group", "letters", "text AS text_a")
    right = probes.selectExpr(
        "block", "growth", "group AS group_b", "letters AS letters_b", "text AS text_b"
    )
    passes_parity_filter = expr(
        f"bit_count(letters ^ letters_b) <= {2 * MAX_EDITS} - growth"
    )
    # Block keys are hashes and may collide, so the group is checked again.
    is_canonical_pair = expr("(growth > 0 OR text_a < text_b) AND group = group_b")
    distance = levenshtein("text_a", "text_b", MAX_EDITS)
    edits = when(
        passes_parity_filter & is_canonical_pair,
        when(F.length("text_a") > _LONG_TEXT_THRESHOLD, 0).otherwise(distance),
    )
    return (
        # Force a sort-merge join: Spark underestimates exploded rows and might broadcast them.
        left.join(right.hint("merge"), "block")
        .select("group", "text_a", "text_b", edits.alias("edits"))
        .filter("edits >= 0")
    )
