"""Fields, per-layer schemas and cleaning rules for the brewery dataset.

The operators are dataset-agnostic; this module holds their brewery-specific configuration.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tierhouse.functions.phones import normalize_phone
from tierhouse.functions.text import parse_decimal
from tierhouse.functions.times import hours_interval
from tierhouse.operators.counts import COUNT
from tierhouse.operators.history import END, START, HistorySpec
from tierhouse.operators.upsert import UPDATE_TIMESTAMP

KEY = "id"

# Non-key fields returned by the API, all as strings.
ATTRIBUTES = (
    "name",
    "brewery_type",
    "city",
    "state",
    "state_province",
    "country",
    "address_1",
    "address_2",
    "address_3",
    "street",
    "postal_code",
    "phone",
    "latitude",
    "longitude",
    "website_url",
)
FIELDS = (KEY, *ATTRIBUTES)
COORDINATES = ("latitude", "longitude")

# Attributes retained in the silver layer, in column order.
SILVER_VALUE_COLUMNS = (
    "address_1",
    "address_2",
    "address_3",
    "brewery_type",
    "city",
    "latitude",
    "longitude",
    "name",
    "phone",
    "postal_code",
    "state",
    "state_province",
    "website_url",
    "country",
)

# Attributes trimmed of leading and trailing spaces (U+0020 only) in the silver layer.
TRIMMED_COLUMNS = (
    "name",
    "brewery_type",
    "city",
    "state",
    "state_province",
    "country",
    "address_1",
    "address_2",
    "address_3",
)

LOCATION_COLUMNS = ("country", "state", "city")
GOLD_DIMENSIONS = (*LOCATION_COLUMNS, "brewery_type")
REQUIRED_COLUMNS = (KEY, *GOLD_DIMENSIONS)

HISTORY_SPEC = HistorySpec(KEY, ATTRIBUTES, null_as=dict.fromkeys(COORDINATES, "0"))

# With schema evolution, the landing and history tables store extra fields in one map column,
# because their names are arbitrary strings and may differ only in case.
NEW_FIELDS = "new_fields"
NEW_FIELDS_COLUMN = f"{NEW_FIELDS} map<string, string>"

# A feed has one snapshot per batch timestamp; within it, record numbers increase in read order.
BATCH_TS = "batch_ts"
RECORD_NO = "record_no"
LATE_AFTER_HOURS = 24

# Sort key that restores the read order of the records in one download.
READ_ORDER = ("fetch_id", "page", "position")


def _struct_fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


RECORD_SCHEMA = StructType(_struct_fields(StringType(), *FIELDS))
LANDING_SCHEMA = StructType(
    [
        *_struct_fields(LongType(), "fetch_id"),
        *_struct_fields(IntegerType(), "page", "position"),
        *RECORD_SCHEMA,
    ]
)
FEED_SCHEMA = StructType(
    [
        *_struct_fields(LongType(), RECORD_NO),
        *_struct_fields(TimestampNTZType(), BATCH_TS, "landed_at"),
        *RECORD_SCHEMA,
    ]
)
BRONZE_SCHEMA = StructType(
    [*RECORD_SCHEMA, *_struct_fields(TimestampNTZType(), START, END)]
)
CLEAN_SCHEMA = StructType(
    [
        StructField(name, DoubleType() if name in COORDINATES else StringType())
        for name in (KEY, *SILVER_VALUE_COLUMNS)
    ]
)
SILVER_SCHEMA = StructType(
    [*CLEAN_SCHEMA, *_struct_fields(TimestampNTZType(), UPDATE_TIMESTAMP)]
)
GOLD_SCHEMA = StructType(
    [
        *_struct_fields(StringType(), *GOLD_DIMENSIONS),
        *_struct_fields(LongType(), COUNT),
    ]
)

_CLEANERS = {
    **dict.fromkeys(TRIMMED_COLUMNS, trim),
    **dict.fromkeys(COORDINATES, parse_decimal),
    "phone": normalize_phone,
}


def cleaned(*names: str) -> list[Column]:
    """Return the silver cleaning expressions for the given raw fields."""
    return list(map(_clean_field, names))


@cache
def _clean_field(name: str) -> Column:
    return _CLEANERS.get(name, col)(name).alias(name)


def clean_records(raw_df: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Apply the silver cleaning rules; ``passthrough_columns`` come first, unchanged."""
    return raw_df.select(*passthrough_columns, KEY, *cleaned(*SILVER_VALUE_COLUMNS))


def is_late() -> Column:
    """Return whether a feed record landed a day or more after its snapshot was taken."""
    return col("landed_at") >= col(BATCH_TS) + hours_interval(LATE_AFTER_HOURS)
