"""Row-level expressions that span many columns.

These are built as SQL strings because every ``Column`` operation is a call into the JVM. On wide
rows, that overhead would exceed the runtime of a small job.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_BYTES_PER_VALUE = 16


def pack_struct(*columns: str) -> Column:
    """Pack the columns into a struct that sorts by them in the given order, with nulls lowest."""
    return expr(f"struct({', '.join(map(_quote_identifier, columns))})")


def digest(
    columns: Iterable[str],
    null_defaults: Mapping[str, str] | None = None,
    map_column: str | None = None,
) -> Column:
    """Hash the columns into a 32-byte SHA-256 digest to reduce shuffle size when comparing rows.

    Bytes FF and FE, which never occur in UTF-8, serve as the value delimiter and the null marker.
    Null is therefore distinct from every string, unless ``null_defaults`` sets a replacement for
    that column. For ``map_column``, entry order and entries with null or empty values are ignored.
    """

    def encode_column(name: str) -> str:
        null_default = (null_defaults or {}).get(name)
        null_hex = "FE" if null_default is None else null_default.encode().hex()
        return (
            f"ifnull(binary(string({_quote_identifier(name)})), X'{null_hex}'), X'FF'"
        )

    parts = list(map(encode_column, columns))
    if map_column:
        filtered_map = (
            f"map_filter({_quote_identifier(map_column)}, (name, value) -> value != '')"
        )
        parts.append(
            f"binary(ifnull(to_json(array_sort(map_entries({filtered_map}))), '[]'))"
        )
    return expr(f"unhex(sha2(concat({', '.join(parts)}), 256))")


def estimate_size_bytes(fields: Iterable[StructField]) -> Column:
    """Conservatively estimate the fields' size as their string bytes plus a per-value overhead."""

    def iter_size_exprs(
        prefix: str, struct_fields: Iterable[StructField]
    ) -> Iterator[str]:
        for field in struct_fields:
            path = prefix + _quote_identifier(field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_size_exprs(f"{path}.", field.dataType)
            elif isinstance(
                field.dataType, (StringType, BinaryType, ArrayType, MapType)
            ):
                yield f"ifnull(octet_length(string({path})), 0)"
            else:
                yield "0"

    size_exprs = list(iter_size_exprs("", fields))
    return expr(" + ".join([f"{_BYTES_PER_VALUE * len(size_exprs)}L", *size_exprs]))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
