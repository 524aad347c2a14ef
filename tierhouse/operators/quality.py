"""Data quality checks, and assertions that fail a job on invalid data."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull, when

from tierhouse.errors import DuplicateKeyError, EmptyDataError
from tierhouse.runtime import is_empty

NULL_FIELDS = "null_fields"


def has_missing_required(required_cols: Sequence[str]) -> Column:
    """Return whether any required column is null. Empty strings do not count as missing."""
    return reduce(operator.or_, map(isnull, required_cols))


def filter_valid_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the rows with no nulls in the required columns."""
    return df.filter(~has_missing_required(required_cols))


def invalid_rows(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the rows with nulls in required columns, listing those columns in ``null_fields``."""
    null_fields = concat_ws(",", *(when(isnull(name), name) for name in required_cols))
    return df.filter(has_missing_required(required_cols)).withColumn(
        NULL_FIELDS, null_fields
    )


def null_report(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return a one-row report of total rows, invalid rows and nulls per required column."""
    return df.agg(
        count("*").alias("total_rows"),
        count_if(has_missing_required(required_cols)).alias("invalid_rows"),
        *(count_if(isnull(name)).alias(f"null_{name}") for name in required_cols),
    ).withColumn("passed", col("invalid_rows") == 0)


def require_rows(df: DataFrame, description: str) -> None:
    """Raise ``EmptyDataError`` if the DataFrame is empty."""
    if is_empty(df):
        raise EmptyDataError(f"No rows in {description}")


def require_unique(df: DataFrame, keys: Sequence[str], description: str) -> None:
    """Raise ``DuplicateKeyError`` on duplicate keys, ignoring rows with a null key column."""
    duplicate_count = (
        df.dropna(subset=list(keys)).groupBy(*keys).count().filter("count > 1").count()
    )
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} keys occur more than once in {description}"
        )
