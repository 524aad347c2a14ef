"""Column expressions for cleaning and comparing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    isnotnull,
    java_method,
    lit,
    lower,
    regexp_replace,
    reverse,
    rlike,
    substr,
    transform,
    trim,
    when,
)

_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal string as a double, returning null for any other input.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1.5d`` and hexadecimal floats.
    """
    return when(rlike(text, lit(_DECIMAL)), trim(text).try_cast("double"))


def strip_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs, line breaks and non-breaking spaces."""
    return btrim(text, lit(" \t\r\n\N{NO-BREAK SPACE}"))


def fold_spelling(text: Column | str) -> Column:
    """Normalize a name to lowercase letters and digits, removing accents and punctuation."""
    # Spark has no built-in for Unicode decomposition (NFD), but it bundles the ICU library.
    decompose_method = lit("com.ibm.icu.text.Normalizer"), lit("decompose")
    decomposed = when(isnotnull(text), java_method(*decompose_method, text, lit(False)))
    return regexp_replace(lower(decomposed), r"[^\p{L}\p{Nd}]+", "")


def strip_common_affixes(left: Column | str, right: Column | str) -> Column:
    """Return an array of both strings with their common prefix and suffix removed.

    The edit distance between the strings is unchanged.
    """

    def strip_prefix_if_equal(pair: Column, length: Column) -> Column:
        prefixes_match = F.left(pair[0], length) == F.left(pair[1], length)
        stripped = transform(pair, lambda text: substr(text, length + 1))
        return when(prefixes_match, stripped).otherwise(pair)

    def strip_prefix_and_reverse(pair: Column) -> Column:
        prefix_lengths = lit([1 << power for power in reversed(range(30))])
        return transform(
            aggregate(prefix_lengths, pair, strip_prefix_if_equal), reverse
        )

    return strip_prefix_and_reverse(
        strip_prefix_and_reverse(array(left, right).cast("array<string>"))
    )
