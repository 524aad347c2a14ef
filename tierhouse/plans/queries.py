"""Entry points for running the batch jobs against a data directory.

Each entry point takes ``(spark, data_dir)``, runs one job in a new working directory under
``spark.checkpoint.dir`` and returns the job's output or report. Existing bronze and silver
tables in the data directory are referenced in place and never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode_outer, lit

from tierhouse.listings import (
    GOLD_DIMENSIONS,
    KEY,
    NEW_FIELDS,
    RECORD_NO,
    RECORD_SCHEMA,
    SILVER_SCHEMA,
    clean_records,
    is_late,
)
from tierhouse.operators.counts import COUNT, count_by
from tierhouse.operators.history import ACTION, diff_histories, is_open
from tierhouse.operators.keyed import lookup_join
from tierhouse.operators.quality import NULL_FIELDS
from tierhouse.operators.upsert import UPDATE_TIMESTAMP
from tierhouse.plans import bronze, gold, maintenance, validation, views
from tierhouse.plans.catch_up import catch_up
from tierhouse.plans.cleanup import clean_up
from tierhouse.plans.daily import OnInvalid, run_daily
from tierhouse.plans.lake import (
    LAYERS,
    LakePaths,
    bronze_table,
    gold_table,
    landing_table,
    silver_table,
)
from tierhouse.plans.landing import run_landing
from tierhouse.plans.release import release_quarantine
from tierhouse.plans.replay import replay_late_snapshots
from tierhouse.plans.silver import plan_refresh, run_silver
from tierhouse.runtime import new_work_path
from tierhouse.sources import pages
from tierhouse.sources.api import RecordedApi
from tierhouse.sources.archive import archive_download
from tierhouse.sources.feed import write_landing_json, get_snapshot, read_json
from tierhouse.sources.inputs import API_PAGES, BRONZE, FEED, SILVER
from tierhouse.sources.tables import Table

RUN_TIME = datetime(2025, 5, 8, 12)
RESTORE_POINT = datetime(2025, 4, 15, 12)
LAST_GOLD_REFRESH = datetime(2025, 4, 23, 12)
NEXT_GOLD_REFRESH = datetime(2025, 4, 30, 12)
REFRESHED_COUNTRY = "Ostrelland"
DRILLED_COUNTRIES = ("Ostrelland", "Sant'Orvia", "Kelm/Varra Union", "01", "", None)


def create_seeded_lake(spark: SparkSession, data_dir: str) -> LakePaths:
    """Create a lake seeded with the bronze and silver tables from ``data_dir``."""
    paths = LakePaths.under(new_work_path(spark, "lake"))
    bronze_table(spark, paths.bronze).adopt(BRONZE.path(data_dir))
    silver_table(spark, paths.silver).adopt(SILVER.path(data_dir))
    return paths


def load_recorded_api(data_dir: str) -> RecordedApi:
    """Return a source that replays the API responses recorded in ``data_dir``."""
    return RecordedApi(API_PAGES.path(data_dir))


def daily_run(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline on the existing tables and return each step's state and row count."""
    paths = create_seeded_lake(spark, data_dir)
    return run_daily(spark, load_recorded_api(data_dir), paths, run_time).to_frame(
        spark
    )


def daily_run_first_day(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the initial load of all three layers from valid API records and return gold."""
    paths = LakePaths.under(new_work_path(spark, "lake"))
    run_daily(
        spark, load_recorded_api(data_dir), paths, run_time, OnInvalid.REJECT
    ).raise_on_failure()
    return gold_table(spark, paths.gold).read()


def daily_run_quarantine(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return gold after a daily run that quarantines invalid silver rows instead of failing."""
    paths = create_seeded_lake(spark, data_dir)
    report = run_daily(
        spark, load_recorded_api(data_dir), paths, run_time, OnInvalid.QUARANTINE
    )
    report.raise_on_failure()
    return gold_table(spark, paths.gold).read()


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending snapshots and return closed, inserted, updated and invalid counts per run."""
    paths = create_seeded_lake(spark, data_dir)
    return catch_up(FEED.read(spark, data_dir), paths.bronze, paths.silver, paths.gold)


def late_snapshot_replay(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Replay late snapshots after a newer daily run and return bronze with silver stats per id."""
    paths = create_seeded_lake(spark, data_dir)
    run_daily(spark, load_recorded_api(data_dir), paths, run_time)
    replay_late_snapshots(FEED.read(spark, data_dir), paths)

    silver_stats = (
        silver_table(spark, paths.silver)
        .read()
        .groupBy(KEY)
        .agg(
            count("*").alias("silver_rows"),
            F.max(UPDATE_TIMESTAMP).alias("silver_updated_at"),
        )
    )
    versions = bronze_table(spark, paths.bronze).read()
    return lookup_join(versions, silver_stats, [KEY]).fillna({"silver_rows": 0})


def lake_cleanup(
    spark: SparkSession, data_dir: str, older_than: timedelta = timedelta(0)
) -> DataFrame:
    """Return file compaction and expired write metrics per layer after a week of runs."""
    paths = create_seeded_lake(spark, data_dir)
    catch_up(FEED.read(spark, data_dir), paths.bronze, paths.silver, paths.gold)
    tables = {
        layer: table_factory(spark, getattr(paths, layer))
        for layer, table_factory in LAYERS.items()
    }
    return clean_up(spark, tables, older_than)


def raw_landing(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Land the records from complete fetches as JSON and read them back."""
    path = new_work_path(spark, "landing")
    run_landing(spark, load_recorded_api(data_dir), path, run_time)
    return landing_table(spark, path).read_or_empty()


def raw_archive_replay(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each archived request with its response and the number of records landed on replay."""
    work_dir = new_work_path(spark, "archive")
    replay_source = archive_download(
        spark, load_recorded_api(data_dir), f"{work_dir}/downloads", run_time
    )
    landing = landing_table(spark, f"{work_dir}/landing")
    run_landing(spark, replay_source, landing.path, run_time)

    join_keys = ["fetch_id", "page", "accepted"]
    records = landing.read_or_empty().withColumn("accepted", lit(True))
    requests = spark.read.parquet(replay_source.path).filter("attempt > 0")
    return lookup_join(
        requests, count_by(records, join_keys, "replayed_records"), join_keys
    ).fillna({"replayed_records": 0})


def fetch_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion status, last page and failed attempt count for each fetch."""
    return pages.build_fetch_report(
        pages.compute_page_outcomes(load_recorded_api(data_dir).request_log(spark))
    )


def api_attempt_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request failure reasons by attempt, to help tune retries and concurrency."""
    return pages.summarize_attempt_outcomes(
        load_recorded_api(data_dir).request_log(spark)
    )


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records from each response body. Corrupt bodies are flagged and quarantined in full."""
    request_log = load_recorded_api(data_dir).request_log(spark)
    corrupt_docs = pages.corrupt_documents(request_log)
    Table(
        spark, new_work_path(spark, "corrupt-documents"), corrupt_docs.schema
    ).overwrite(corrupt_docs)
    return pages.scan_documents(request_log, RECORD_SCHEMA)


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in API responses with the declared schema."""
    return pages.profile_schema_drift(
        load_recorded_api(data_dir).request_log(spark), RECORD_SCHEMA
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Fetch, land and merge the API records, then return bronze."""
    paths = create_seeded_lake(spark, data_dir)
    bronze.run_bronze(
        spark, load_recorded_api(data_dir), paths.landing, paths.bronze, run_time
    )
    return bronze_table(spark, paths.bronze).read()


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Merge into bronze with schema evolution and return one row per version and new field."""
    paths = create_seeded_lake(spark, data_dir)
    source = load_recorded_api(data_dir)
    bronze.run_bronze(
        spark, source, paths.landing, paths.bronze, run_time, track_new_fields=True
    )
    new_fields = explode_outer(NEW_FIELDS).alias("field", "value")
    return (
        bronze_table(spark, paths.bronze)
        .read()
        .select(*BRONZE.schema.names, new_fields)
    )


def bronze_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first snapshot as JSON and return a new bronze table loaded from it."""
    paths = LakePaths.under(new_work_path(spark, "lake"))
    snapshot = get_snapshot(FEED.read(spark, data_dir), 0)
    write_landing_json(snapshot.records, paths.landing)
    bronze.load_snapshot(
        read_json(spark, paths.landing), paths.bronze, snapshot.run_time
    )
    return bronze_table(spark, paths.bronze).read()


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending snapshots and return bronze."""
    paths = create_seeded_lake(spark, data_dir)
    bronze.load_backlog(FEED.read(spark, data_dir), paths.bronze)
    return bronze_table(spark, paths.bronze).read()


def bronze_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the rows that merging the first snapshot would close and insert."""
    paths = create_seeded_lake(spark, data_dir)
    target_path = new_work_path(spark, "change-set")
    snapshot = get_snapshot(FEED.read(spark, data_dir), 0)
    bronze.publish_change_set(
        snapshot.records, paths.bronze, target_path, snapshot.run_time
    )
    return (
        bronze.change_set_table(spark, target_path)
        .read()
        .select(ACTION, *BRONZE.schema.names)
    )


def bronze_merge_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last snapshot as a full extract, closing missing listings, and return bronze."""
    paths = create_seeded_lake(spark, data_dir)
    snapshot = get_snapshot(FEED.read(spark, data_dir), -1)
    bronze.load_snapshot(
        snapshot.records, paths.bronze, snapshot.run_time, close_absent=True
    )
    return bronze_table(spark, paths.bronze).read()


def bronze_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build history from on-time records, apply the late ones and return the diff per version."""
    table = bronze_table(spark, new_work_path(spark, "history"))
    feed = FEED.read(spark, data_dir)
    on_time_records = feed.filter(~is_late())
    late_records = feed.filter(is_late())
    maintenance.rebuild_history(on_time_records, table.path)
    original_history = table.read()
    maintenance.apply_late_records(on_time_records, late_records, table.path)
    return diff_histories(original_history, table.read(), KEY)


def bronze_rollback(
    spark: SparkSession, data_dir: str, restore_point: datetime = RESTORE_POINT
) -> DataFrame:
    """Roll back the runs after ``restore_point`` and return bronze."""
    paths = create_seeded_lake(spark, data_dir)
    maintenance.roll_back(spark, paths.bronze, restore_point)
    return bronze_table(spark, paths.bronze).read()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history as contiguous periods, with formatting-only changes collapsed."""
    target_path = new_work_path(spark, "compacted")
    maintenance.compact(spark, create_seeded_lake(spark, data_dir).bronze, target_path)
    return maintenance.compacted_table(spark, target_path).read()


def silver_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records with trimmed text, normalized phone numbers and numeric coordinates."""
    return clean_records(FEED.read(spark, data_dir), RECORD_NO)


def silver_first_load(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return a new silver table loaded from all open bronze rows."""
    target_path = new_work_path(spark, "silver")
    run_silver(spark, create_seeded_lake(spark, data_dir).bronze, target_path, run_time)
    return silver_table(spark, target_path).read()


def silver_upsert(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the open bronze rows into silver and return the result."""
    paths = create_seeded_lake(spark, data_dir)
    run_silver(spark, paths.bronze, paths.silver, run_time)
    return silver_table(spark, paths.silver).read()


def silver_upsert_conflicts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the ids that a silver upsert skips because their open bronze rows conflict."""
    open_rows = BRONZE.read(spark, data_dir).filter(is_open())
    return plan_refresh(SILVER.read(spark, data_dir), open_rows, run_time).conflicts


def silver_rebuild_after_rollback(
    spark: SparkSession, data_dir: str, restore_point: datetime = RESTORE_POINT
) -> DataFrame:
    """Roll back all three layers and return silver joined with its gold counts."""
    paths = create_seeded_lake(spark, data_dir)
    gold.run_gold(spark, paths.silver, paths.gold)
    maintenance.roll_back_layers(
        spark, paths.bronze, paths.silver, paths.gold, restore_point
    )
    return _with_gold_count(silver_table(spark, paths.silver).read(), paths.gold)


def silver_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with null counts for silver's required fields and the validation status."""
    return validation.run_validation(
        spark, create_seeded_lake(spark, data_dir).silver, gate=False
    )


def silver_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split silver into valid and invalid rows and return the quarantine table."""
    paths = create_seeded_lake(spark, data_dir)
    validation.split_silver(
        spark, paths.silver, new_work_path(spark, "valid"), paths.quarantine
    )
    return validation.get_quarantine_table(
        spark, paths.quarantine, SILVER_SCHEMA
    ).read()


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the quarantine and return silver rows labelled valid, released or quarantined."""
    paths = create_seeded_lake(spark, data_dir)
    valid_table = silver_table(spark, new_work_path(spark, "valid"))
    validation.split_silver(spark, paths.silver, valid_table.path, paths.quarantine)
    base_commit = valid_table.latest()
    release_quarantine(
        spark, paths.bronze, valid_table.path, paths.quarantine, paths.gold
    )

    rows_by_status = {
        "valid": valid_table.read(base_commit),
        "released": valid_table.read_appended(base_commit),
    }
    labelled_dfs = (
        df.withColumn("status", lit(status)) for status, df in rows_by_status.items()
    )
    rows_with_counts = _with_gold_count(
        reduce(DataFrame.union, labelled_dfs), paths.gold
    )
    quarantined = validation.get_quarantine_table(
        spark, paths.quarantine, SILVER_SCHEMA
    ).read()
    quarantined = quarantined.drop(NULL_FIELDS).withColumn("status", lit("quarantined"))
    return rows_with_counts.unionByName(quarantined, allowMissingColumns=True)


def gold_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite gold with silver counts by country, state, city and type, and return it."""
    paths = create_seeded_lake(spark, data_dir)
    gold.run_gold(spark, paths.silver, paths.gold)
    return gold_table(spark, paths.gold).read()


def gold_country_refresh(
    spark: SparkSession, data_dir: str, country: str = REFRESHED_COUNTRY
) -> DataFrame:
    """Build gold from silver, recompute one country from newer bronze data and return gold."""
    paths = create_seeded_lake(spark, data_dir)
    gold.run_gold(spark, paths.silver, paths.gold)
    gold.refresh_country(spark, paths.bronze, paths.gold, country)
    return gold_table(spark, paths.gold).read()


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_GOLD_REFRESH,
    until: datetime = NEXT_GOLD_REFRESH,
) -> DataFrame:
    """Incrementally refresh gold from ``since`` to ``until`` and return the changes per group."""
    paths = create_seeded_lake(spark, data_dir)
    gold.rebuild_as_of(spark, paths.bronze, paths.gold, since)
    return gold.refresh_incrementally(spark, paths.bronze, paths.gold, since, until)


def country_drill_through(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str | None] = DRILLED_COUNTRIES,
) -> DataFrame:
    """Return listings and their aggregate counts for ``countries``, using partition pruning."""
    paths = LakePaths.under(new_work_path(spark, "lake"))
    silver_table(spark, paths.silver).overwrite(SILVER.read(spark, data_dir))
    gold.run_gold(spark, paths.silver, paths.gold)
    views.register_layer_views(spark, silver=paths.silver, gold=paths.gold)
    return reduce(
        DataFrame.union, (views.drill_through(spark, country) for country in countries)
    )


def _with_gold_count(listings: DataFrame, gold_path: str) -> DataFrame:
    counts = gold_table(listings.sparkSession, gold_path).read()
    return lookup_join(
        listings, counts.withColumnRenamed(COUNT, "gold_count"), GOLD_DIMENSIONS
    )
