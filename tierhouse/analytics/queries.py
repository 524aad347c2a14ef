"""Analytics queries that run on a data directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tierhouse.analytics import (
    consistency,
    duplicates,
    estimates,
    feed,
    fields,
    history,
    locations,
    maps,
    other_schemas,
)
from tierhouse.operators.history import as_of, is_open
from tierhouse.plans.gold import run_gold
from tierhouse.plans.lake import gold_table
from tierhouse.plans.queries import create_seeded_lake
from tierhouse.sources.feed import get_snapshot
from tierhouse.sources.inputs import BRONZE, FEED, SILVER, ParquetInput

DEFAULT_AS_OF_TIME = datetime(2025, 4, 1, 12)
FIRST_DAY = date(2025, 3, 1)
LAST_DAY = date(2025, 4, 30)


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot by id, keeping the last record read."""
    return feed.deduplicate(FEED.read(spark, data_dir))


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids per snapshot, distinguishing redundant copies from conflicting records.

    Use ``load_snapshot(..., refuse_repeats=True)`` to reject snapshots with duplicate ids.
    """
    return feed.find_key_conflicts(FEED.read(spark, data_dir))


def feed_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the first snapshot: new, changed, unchanged and absent ids."""
    first_snapshot = get_snapshot(FEED.read(spark, data_dir), 0)
    return feed.preview_changes(
        first_snapshot.records, bronze_open_rows(spark, data_dir)
    )


def feed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive snapshots to detect incomplete deliveries or unusual change volume."""
    return feed.diff_snapshots(FEED.read(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each snapshot to detect missing or degraded columns."""
    return feed.profile_columns(FEED.read(spark, data_dir))


def feed_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that disappear from the snapshots, which a merge does not detect."""
    return feed.find_absence_periods(FEED.read(spark, data_dir))


def feed_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each snapshot took to fully arrive, to decide how long merges should wait."""
    return feed.compute_delivery_lag(FEED.read(spark, data_dir))


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listings per country, for each snapshot and across all snapshots."""
    return estimates.estimate_distinct_ids(FEED.read(spark, data_dir))


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that account for at least 1% of the feed, with approximate row counts."""
    return estimates.find_frequent_cities(FEED.read(spark, data_dir))


def bronze_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open bronze versions, which hold the current listings in raw form."""
    return BRONZE.read(spark, data_dir).filter(is_open())


def bronze_as_of(
    spark: SparkSession, data_dir: str, time: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the bronze listings."""
    return as_of(BRONZE.read(spark, data_dir), time)


def bronze_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each id for gaps, overlaps, duplicate rows, and missing or multiple open versions."""
    return history.audit_integrity(BRONZE.read(spark, data_dir))


def bronze_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with one row per field change, including the old and new values."""
    return history.get_column_changes(BRONZE.read(spark, data_dir))


def bronze_daily_churn(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count opened versions, closed versions, new ids and active listings per day."""
    return history.compute_daily_churn(
        BRONZE.read(spark, data_dir), first_day, last_day
    )


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between listing types, such as from planned to open or closed."""
    return history.type_transitions(BRONZE.read(spark, data_dir))


def location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize listing relocations by origin and destination city."""
    return history.location_moves(BRONZE.read(spark, data_dir))


def gold_daily_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Reconstruct daily counts by state and type as of noon, since gold overwrites its counts."""
    return history.compute_daily_counts(
        BRONZE.read(spark, data_dir), first_day, last_day
    )


def silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for each id whether silver matches bronze, is pending a refresh, or needs repair."""
    return consistency.reconcile(
        SILVER.read(spark, data_dir), BRONZE.read(spark, data_dir)
    )


def gold_reconcile(
    spark: SparkSession, data_dir: str, gold_path: str | None = None
) -> DataFrame:
    """Find stored gold counts that differ from the counts of the open bronze rows.

    If ``gold_path`` is omitted, gold is first built from the silver data in ``data_dir``.
    """
    if gold_path is None:
        paths = create_seeded_lake(spark, data_dir)
        run_gold(spark, paths.silver, gold_path := paths.gold)
    gold_df = gold_table(spark, gold_path).read()
    return consistency.reconcile_gold_counts(gold_df, BRONZE.read(spark, data_dir))


def silver_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each silver row to its source bronze version and count the newer versions."""
    return consistency.trace_lineage(
        SILVER.read(spark, data_dir), BRONZE.read(spark, data_dir)
    )


def silver_repair_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose values for null critical fields in silver from each listing's other versions."""
    return consistency.propose_repairs(
        SILVER.read(spark, data_dir), BRONZE.read(spark, data_dir)
    )


def phone_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per country the share of current phones that are invalid as international numbers."""
    return fields.audit_phones(bronze_open_rows(spark, data_dir))


def phone_full_e164(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current phones as true E.164 numbers, with calling codes learned from the listings."""
    return fields.normalize_phones_to_e164(bronze_open_rows(spark, data_dir))


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per country the share of current coordinates that are missing or invalid once parsed."""
    return fields.coordinate_audit(bronze_open_rows(spark, data_dir))


def gold_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listing counts at every level of the location hierarchy for drill-down analysis."""
    return locations.rollup_counts(SILVER.read(spark, data_dir))


def gold_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot listing counts per state into one column per type."""
    return locations.pivot_types_by_state(SILVER.read(spark, data_dir))


def gold_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities per country by listing count, with their share of listings."""
    return locations.get_top_cities(SILVER.read(spark, data_dir))


def location_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city spelling to its most common variant, with the total count across variants."""
    return locations.map_spelling_variants(SILVER.read(spark, data_dir))


def duplicate_listing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of listings in the same city with near-duplicate names."""
    return duplicates.find_similar_name_pairs(SILVER.read(spark, data_dir))


def duplicate_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids that belong to the same business by shared phone numbers and websites."""
    return duplicates.cluster_by_contact(SILVER.read(spark, data_dir))


def geo_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per grid cell at three zoom levels."""
    return maps.compute_grid_density(SILVER.read(spark, data_dir))


def geo_nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbour within 25 km of each listing with valid coordinates."""
    return maps.find_nearest_listings(SILVER.read(spark, data_dir))


def geo_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find walkable districts: clusters of three or more listings linked by hops of up to 200 m."""
    return maps.districts(SILVER.read(spark, data_dir))


def geo_misplaced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's distance from the centre of its city and flag outliers over 200 km."""
    return maps.flag_location_outliers(SILVER.read(spark, data_dir))


def event_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version each user's last event type per day using the shared SCD Type 2 history operator."""
    return other_schemas.build_user_state_history(
        ParquetInput("events").read(spark, data_dir)
    )


def retail_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows of the order line fact table by region, nation, segment and return flag."""
    table_names = ("lineitem", "orders", "customer", "nation", "region")
    return other_schemas.count_order_lines_by_location(
        *(ParquetInput(name).read(spark, data_dir) for name in table_names)
    )
