"""Encode partition values as unique folder names, and decode them again.

Spark's default names do not distinguish null from ``''`` and can exceed storage name length limits.
These names are URL-encoded, with ``~`` instead of ``%``, so they are identical in rows and paths.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, map_from_arrays

_LONG_VALUE_PREFIX = "~long-"
# Each byte encodes to at most three characters, and most file systems limit names to 255.
_MAX_VALUE_BYTES = 70


def encode_partition_value(column: str) -> Column:
    """Encode a string column as a partition folder name."""
    encoded = f"replace(replace(replace(url_encode({column}), '%', '~'), '*', '~2A'), '_', '~5F')"
    return expr(f"""CASE WHEN {column} IS NULL THEN '~null'
                 WHEN {column} = '' THEN '~empty'
                 WHEN octet_length({column}) > {_MAX_VALUE_BYTES}
                     THEN '{_LONG_VALUE_PREFIX}' || sha2({column}, 256)
                 ELSE {encoded} END""")


def decode_partition_value(key: str, long_values: Mapping[str, str]) -> Column:
    """Decode a column of folder names. Any filter on the result supports partition pruning."""
    decoded = expr(f"""CASE WHEN NOT contains({key}, '~') THEN replace({key}, '+', ' ')
                 WHEN {key} = '~null' THEN NULL
                 WHEN {key} = '~empty' THEN ''
                 ELSE url_decode(replace({key}, '~', '%')) END""")
    if not long_values:
        return decoded
    lookup = map_from_arrays(lit(list(long_values)), lit(list(long_values.values())))
    return coalesce(lookup[col(key)], decoded)


def collect_long_values(column: str, key: str) -> Column:
    """Aggregate one (name, value) pair per hashed folder name, since hashes cannot be decoded."""
    return expr(
        f"collect_set(if(startswith({key}, '{_LONG_VALUE_PREFIX}'), array({key}, {column}), NULL))"
    )
