"""Gold jobs: aggregate listing counts by country, state, city and type."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierhouse.errors import JobError
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import GOLD_DIMENSIONS, REQUIRED_COLUMNS, cleaned
from tierhouse.operators.counts import COUNT, apply_count_deltas, count_by
from tierhouse.operators.history import as_of, valid_at
from tierhouse.operators.quality import filter_valid_rows
from tierhouse.plans.lake import bronze_table, gold_table, silver_table
from tierhouse.runtime import materialize
from tierhouse.sources.commits import Commit, Progress


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    valid_only: bool = False,
    published_path: str | None = None,
) -> Commit:
    """Overwrite gold with counts of all silver rows, or only valid ones. Fails if there are none.

    Once ``published_path`` is set, this and all later gold jobs keep the published copy in sync.
    """
    gold = gold_table(spark, gold_path)
    listings = silver_table(spark, silver_path).read()
    if valid_only:
        listings = filter_valid_rows(listings, REQUIRED_COLUMNS)
    if published_path:
        gold.publish_at(published_path)
    return gold.reset(count_by(listings, GOLD_DIMENSIONS), allow_empty=False)


def refresh_country(
    spark: SparkSession, bronze_path: str, gold_path: str, country: str
) -> Commit:
    """Recompute one country from its open bronze rows. No other partition is read or rewritten."""
    open_rows = bronze_table(spark, bronze_path).read_open()
    counts = count_by(open_rows.select(*cleaned(*GOLD_DIMENSIONS)), GOLD_DIMENSIONS)
    return gold_table(spark, gold_path).replace_partition(counts, country)


def rebuild_as_of(
    spark: SparkSession, bronze_path: str, gold_path: str, as_of_time: datetime
) -> Commit:
    """Overwrite gold with counts of the bronze versions that were valid at ``as_of_time``."""
    versions = as_of(bronze_table(spark, bronze_path).read(), as_of_time)
    counts = count_by(versions.select(*cleaned(*GOLD_DIMENSIONS)), GOLD_DIMENSIONS)
    return gold_table(spark, gold_path).reset(counts, Progress.of_run(as_of_time))


def refresh_incrementally(
    spark: SparkSession,
    bronze_path: str,
    gold_path: str,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Refresh gold using only the versions opened or closed between ``since`` and ``until``.

    Groups whose count drops to 0 are deleted. Returns every group with its previous count,
    additions, removals and new count. Fails unless gold's high-water mark equals ``since``, because
    reapplying or skipping deltas would permanently corrupt the counts.
    """
    gold = gold_table(spark, gold_path)
    base_commit = gold.latest()
    if until <= since or not base_commit.stands_at(Progress.of_run(since)):
        raise JobError(f"{gold_path} cannot be moved from {since} to {until}")

    since_ts = timestamp_ntz_lit(since)
    until_ts = timestamp_ntz_lit(until)
    changes = (
        bronze_table(spark, bronze_path)
        .read_changed(since)
        .filter(valid_at(since_ts) != valid_at(until_ts))
        .select(*cleaned(*GOLD_DIMENSIONS), valid_at(until_ts).alias("entered"))
    )
    updated_counts = materialize(
        apply_count_deltas(gold.read(), changes, GOLD_DIMENSIONS, "entered")
    )
    positive_counts = updated_counts.filter(col(COUNT) > 0)
    gold.overwrite(
        positive_counts, based_on=base_commit, progress=Progress.of_run(until)
    )
    return updated_counts
