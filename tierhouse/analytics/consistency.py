"""Reconciliation of the silver and gold tables against the bronze history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tierhouse.functions.rows import digest
from tierhouse.listings import (
    COORDINATES,
    GOLD_DIMENSIONS,
    KEY,
    SILVER_VALUE_COLUMNS,
    clean_records,
    cleaned,
)
from tierhouse.operators.counts import COUNT
from tierhouse.operators.history import START, is_open
from tierhouse.operators.keyed import has_hot_key, lookup_join
from tierhouse.operators.point_in_time import point_in_time_lookup
from tierhouse.operators.quality import has_missing_required
from tierhouse.operators.upsert import UPDATE_TIMESTAMP


def reconcile(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare silver with the cleaned open bronze rows and return a status for each id.

    The next refresh fixes ``missing`` and ``stale`` ids. It does not fix ``drifted`` (values
    differ although silver is not older), ``ambiguous`` (conflicting rows within one table) or
    ``no_open_version``. All other ids are ``equal``.
    """
    bronze_hashes = _hash_listings(
        clean_records(bronze.filter(is_open()), START), START, "expected"
    )
    silver_hashes = _hash_listings(silver, UPDATE_TIMESTAMP, "stored")
    has_conflict = (F.min("stored") != F.max("stored")) | (
        F.min("expected") != F.max("expected")
    )
    status = (
        when(F.min("stored").isNull(), "missing")
        .when(F.min("expected").isNull(), "no_open_version")
        .when(has_conflict, "ambiguous")
        .when(F.min("stored") == F.min("expected"), "equal")
        .when(F.max(UPDATE_TIMESTAMP) < F.max(START), "stale")
        .otherwise("drifted")
    )
    return (
        bronze_hashes.unionByName(silver_hashes, allowMissingColumns=True)
        .filter(isnotnull(KEY))
        .groupBy(KEY)
        .agg(status.alias("status"))
    )


def reconcile_gold_counts(gold: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return groups whose gold and open bronze row counts differ, along with the difference."""
    current = bronze.filter(is_open()).select(
        *cleaned(*GOLD_DIMENSIONS), lit(True).alias("open")
    )
    return (
        gold.unionByName(current, allowMissingColumns=True)
        .groupBy(*GOLD_DIMENSIONS)
        .agg(
            zeroifnull(F.sum(COUNT)).alias("gold_count"),
            count("open").alias("bronze_count"),
        )
        .withColumn("excess", expr("gold_count - bronze_count"))
        .filter("excess != 0")
    )


def trace_lineage(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Find the bronze version valid at each silver row's update time and count newer versions."""
    is_skewed = has_hot_key(
        silver.select(KEY).union(bronze.select(KEY)).dropna(), [KEY]
    )
    return point_in_time_lookup(
        silver, bronze, KEY, UPDATE_TIMESTAMP, is_skewed
    ).select(
        KEY,
        UPDATE_TIMESTAMP,
        col("valid_start").alias("source_start"),
        col("later_starts").alias("newer_versions"),
        col("next_start").alias("behind_since"),
    )


def propose_repairs(silver: DataFrame, bronze: DataFrame) -> DataFrame:
    """Propose the latest non-blank bronze value for each null location or type in silver."""
    incomplete_rows = silver.filter(
        isnotnull(KEY) & has_missing_required(GOLD_DIMENSIONS)
    )
    null_fields = (
        incomplete_rows.unpivot(KEY, list(GOLD_DIMENSIONS), "field", "value")
        .filter(isnull("value"))
        .select(KEY, "field")
        .distinct()
    )
    latest = F.max(struct(START, "value"))
    proposals = (
        lookup_join(bronze, incomplete_rows.select(KEY).distinct(), [KEY], "left_semi")
        .select(KEY, START, *cleaned(*GOLD_DIMENSIONS))
        .unpivot([KEY, START], list(GOLD_DIMENSIONS), "field", "value")
        .filter(col("value") != "")
        .groupBy(KEY, "field")
        .agg(
            latest["value"].alias("proposed_value"), latest[START].alias("source_start")
        )
    )
    return null_fields.join(proposals, [KEY, "field"], "left")


def _hash_listings(listings: DataFrame, timestamp_col: str, hash_col: str) -> DataFrame:
    # Add zero to normalize -0.0 to 0.0: they are the same coordinate but serialize differently.
    normalized = listings.withColumns({axis: col(axis) + 0.0 for axis in COORDINATES})
    return normalized.select(
        KEY, timestamp_col, digest(SILVER_VALUE_COLUMNS).alias(hash_col)
    )
