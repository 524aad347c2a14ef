"""Quarantine release: repair rows from their history and return them to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, forall, isnotnull, struct, when

from tierhouse.analytics.consistency import propose_repairs
from tierhouse.listings import GOLD_DIMENSIONS, KEY, SILVER_SCHEMA
from tierhouse.operators.keyed import lookup_join
from tierhouse.plans.gold import run_gold
from tierhouse.plans.lake import bronze_table, silver_table
from tierhouse.plans.validation import get_quarantine_table, run_validation
from tierhouse.runtime import materialize_and_measure
from tierhouse.sources.commits import Progress


def release_quarantine(
    spark: SparkSession,
    bronze_path: str,
    valid_path: str,
    quarantine_path: str,
    gold_path: str,
) -> int:
    """Move rows that can be fully repaired from history to the valid table, and recompute gold.

    Returns the number of rows moved. They keep their ``update_timestamp``, so newer bronze versions
    still overwrite them. The valid table is written first and records the quarantine and bronze
    versions used. A restart therefore selects the same rows and only removes them from quarantine.
    """
    bronze = bronze_table(spark, bronze_path)
    valid = silver_table(spark, valid_path)
    quarantine = get_quarantine_table(spark, quarantine_path, SILVER_SCHEMA)
    quarantine_commit = quarantine.latest()
    writer = f"release of quarantine {quarantine_commit.version}"
    bronze_commit = bronze.commit(
        valid.latest().progress.get(writer, bronze.latest().version)
    )

    measured = materialize_and_measure(
        _with_repairs(quarantine.read(quarantine_commit), bronze.read(bronze_commit)),
        col("released"),
    )
    if measured.count:
        repaired_cols = {name: col("repaired")[name] for name in GOLD_DIMENSIONS}
        released_df = (
            measured.rows.filter("released")
            .withColumns(repaired_cols)
            .select(*SILVER_SCHEMA.names)
        )
        valid.append(released_df, progress=Progress(writer, bronze_commit.version))
        quarantine.overwrite(
            measured.rows.filter("NOT released"), based_on=quarantine_commit
        )
    run_validation(spark, valid_path)
    run_gold(spark, valid_path, gold_path)
    return measured.count


def _with_repairs(df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add a ``repaired`` struct of location and type, and a ``released`` flag for complete rows."""
    proposal_aggs = (
        F.max(when(col("field") == name, col("proposed_value"))).alias(name)
        for name in GOLD_DIMENSIONS
    )
    proposals_df = (
        propose_repairs(df, history_df)
        .groupBy(KEY)
        .agg(struct(*proposal_aggs).alias("found"))
    )
    repaired_cols = [
        coalesce(name, col("found")[name]).alias(name) for name in GOLD_DIMENSIONS
    ]
    is_releasable = isnotnull(KEY) & forall(array(*repaired_cols), isnotnull)
    joined_df = lookup_join(df, proposals_df, [KEY])
    return joined_df.withColumns(
        {"repaired": struct(*repaired_cols), "released": is_releasable}
    ).drop("found")
