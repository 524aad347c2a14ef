"""Column expressions for parsing an API response body: a JSON array of flat objects.

``from_json`` alone is too permissive. It accepts a single object as an array, ignores trailing
content after the closing bracket and normalizes numbers (``1.50`` becomes ``1.5``), which would
cause false positives in change detection. The functions in this module handle those cases.
"""

from __future__ import annotations

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    call_function,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# JSON string contents and numbers, as defined by RFC 8259.
_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Captures the text up to the next unquoted number, and that number if it is a complete JSON value.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_NUMBER})(?=\s*+[,\]}}])'

# Matches any JSON string, capturing its contents only if it is an object key.
_KEY_OR_STRING = rf'"(?:({_STRING_CONTENT})"(?=\s*+:)|{_STRING_CONTENT}")'
_STRING_OR_SPACE = r'("(?:[^"\\]|\\.)*")|\s+'

# Terminates the envelope and tags quoted numbers. Randomized to avoid collisions with body content.
_SENTINEL = f"s{uuid.uuid4().hex[-15:]}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_SENTINEL}_damage",
}


def parse_records(body: Column | str, schema: StructType) -> Column:
    """Parse the body into structs of strings, or return null if it is not an array of objects.

    Numbers keep their original formatting, even in nested values, which lose only whitespace and
    redundant escapes. Missing keys become null and keys not in the schema are ignored.
    """
    quoted_body = regexp_replace(body, _NEXT_NUMBER, f'$1"{_SENTINEL}$2"')
    field_exprs = (f"""if(contains(record.`{name}`, '{_SENTINEL}'),
               regexp_replace(record.`{name}`, '"?{_SENTINEL}([^"]*)"?', '$1'),
               record.`{name}`) AS `{name}`""" for name in schema.names)
    unquote = expr(f"record -> struct({', '.join(field_exprs)})")
    return call_function(
        "transform", _parse_objects(quoted_body, _with_sentinel_field(schema)), unquote
    )


def count_records(body: Column | str) -> Column:
    """Count the objects in the body, or return null if it is not an array of objects."""
    return array_size(_parse_objects(body, _with_sentinel_field(StructType())))


def extract_undeclared_fields(body: Column | str, schema: StructType) -> Column:
    """Return a map of the fields not in the schema for each object in a JSON array of objects.

    Strings are decoded; other values keep their raw JSON, minus whitespace outside strings. Null
    values are omitted, and duplicate keys resolve to the last value. This uses a Python UDF
    because no built-in function preserves nested JSON verbatim.
    """
    declared_fields = set(schema.names)

    # Nested functions are serialized with the task, so executors don't need this package installed.
    def parse_body(text: str) -> list[list[tuple[str, str]]]:
        decode = json.JSONDecoder(parse_int=str).raw_decode
        match_separators = re.compile(r"[\s,:]*").match
        objects = []
        pos = match_separators(text, text.index("[") + 1).end()
        while text[pos] == "{":
            undeclared_fields, pos = {}, match_separators(text, pos + 1).end()
            while text[pos] != "}":
                key, pos = decode(text, pos)
                value, end = decode(text, pos := match_separators(text, pos).end())
                if key not in declared_fields:
                    is_string_or_null = value is None or text[pos] == '"'
                    undeclared_fields[key] = (
                        value
                        if is_string_or_null
                        else re.sub(_STRING_OR_SPACE, r"\1", text[pos:end])
                    )
                pos = match_separators(text, end).end()
            pairs = (pair for pair in undeclared_fields.items() if pair[1] is not None)
            objects.append(
                [
                    tuple(item.encode(errors="replace") for item in pair)
                    for pair in pairs
                ]
            )
            pos = match_separators(text, pos + 1).end()
        return objects

    def parse_batch(bodies: pa.Array) -> pa.Array:
        result_type = pa.list_(pa.map_(pa.string(), pa.string()))
        return pa.array(
            map(parse_body, bodies.to_pylist()), result_type, size=len(bodies)
        )

    return arrow_udf(parse_batch, "array<map<string, string>>")(body)


def object_shapes(body: Column | str) -> Column:
    """Return each object's keys and JSON types, or null if the body is not an array of objects.

    Each element is a struct of two arrays, ``fields`` and ``json_types``, in document order.
    """
    blanked_body = regexp_replace(body, _KEY_OR_STRING, '"$1"')
    return transform(
        _parse_objects(blanked_body, MapType(StringType(), StringType())),
        lambda record: struct(
            map_keys(record).alias("fields"),
            transform(map_values(record), _json_type).alias("json_types"),
        ),
    )


def _json_type(value: Column) -> Column:
    """Infer the type of a JSON value read as text. String values must already be blanked."""
    return (
        when(value == "", "string")
        .when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _with_sentinel_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(_SENTINEL, StringType())])


def _parse_objects(body: Column | str, element_type: StructType | MapType) -> Column:
    """Parse the body as an array of objects, or return null if it is malformed.

    The body is wrapped in an array and followed by a sentinel, which is the second element only if
    the body is a single JSON value.
    """
    corrupt_record_col = _STRICT_JSON_OPTIONS["columnNameOfCorruptRecord"]
    envelope_type = (
        StructType()
        .add(_SENTINEL, ArrayType(ArrayType(element_type)))
        .add(corrupt_record_col, StringType())
    )
    wrapped_body = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',[{{"{_SENTINEL}":""}}]]}}')
    )

    def unwrap(envelope: Column) -> Column:
        objects, sentinel_array = (get(envelope[_SENTINEL], index) for index in (0, 1))
        is_valid = (
            get(sentinel_array, 0)[_SENTINEL].isNotNull()
            & envelope[corrupt_record_col].isNull()
        )
        return when(is_valid & forall(objects, isnotnull), objects)

    # Use a single-element array so the JSON is parsed once, however often the result is referenced.
    return transform(
        array(from_json(wrapped_body, envelope_type, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
