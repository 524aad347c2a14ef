"""Entry points for running the streaming queries on a data directory.

Each function takes ``(spark, data_dir)``, streams all available files of one source table and
returns the contents of the sink table. Checkpoints and tables are written to a new working
directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.lake import bronze_table, gold_table, silver_table
from tierhouse.runtime import new_work_path
from tierhouse.sources.feed import write_landing_json, stream_json
from tierhouse.sources.inputs import FEED, RUNS, SILVER
from tierhouse.streaming import ingest, layers, panels
from tierhouse.streaming.runner import StreamRunner


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing JSON record once and return a summary by snapshot and country."""
    work_dir, runner = _create_stream_runner(spark)
    write_landing_json(FEED.read(spark, data_dir), f"{work_dir}/landing")
    record_table = ingest.get_record_table(spark, f"{work_dir}/records")
    landing_df = stream_json(spark, f"{work_dir}/landing")
    ingest.store_records(landing_df, record_table.path, runner).awaitTermination()
    return ingest.summarize_deliveries(record_table.read_or_empty())


def stream_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records as they arrive and return hourly data quality metrics."""
    work_dir, runner = _create_stream_runner(spark)
    quality = ingest.get_quality_table(spark, f"{work_dir}/quality")
    output_paths = (f"{work_dir}/valid", f"{work_dir}/quarantine", quality.path)
    ingest.validate_and_route_records(
        FEED.stream(spark, data_dir), *output_paths, runner
    ).awaitTermination()
    return quality.read_or_empty()


def stream_bronze_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze history from the streamed feed, handling late and duplicate records."""
    work_dir, runner = _create_stream_runner(spark)
    bronze = bronze_table(spark, f"{work_dir}/bronze")
    layers.maintain_history(
        FEED.stream(spark, data_dir), bronze.path, runner
    ).awaitTermination()
    return bronze.read_or_empty()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the streamed feed, upsert it into the existing silver table and return the result."""
    work_dir, runner = _create_stream_runner(spark)
    silver = silver_table(spark, f"{work_dir}/silver")
    silver.adopt(SILVER.path(data_dir))
    layers.maintain_silver(
        FEED.stream(spark, data_dir), silver.path, runner
    ).awaitTermination()
    return silver.read()


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location counts from the streamed feed, using the latest record for each id."""
    work_dir, runner = _create_stream_runner(spark)
    gold = gold_table(spark, f"{work_dir}/gold")
    layers.maintain_gold(
        FEED.stream(spark, data_dir), gold.path, runner
    ).awaitTermination()
    return gold.read_or_empty()


def stream_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and successful runs over 24-hour windows that slide every six hours."""
    work_dir, runner = _create_stream_runner(spark)
    trend = panels.trend_table(spark, f"{work_dir}/trend")
    panels.maintain_trend(
        RUNS.stream(spark, data_dir), trend.path, runner
    ).awaitTermination()
    return trend.read_or_empty()


def stream_run_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return each job's latest run and failure count since last success."""
    work_dir, runner = _create_stream_runner(spark)
    status = panels.status_table(spark, f"{work_dir}/status")
    panels.maintain_status(
        RUNS.stream(spark, data_dir), status.path, runner
    ).awaitTermination()
    return status.read_or_empty()


def _create_stream_runner(spark: SparkSession) -> tuple[str, StreamRunner]:
    work_dir = new_work_path(spark, "stream")
    return work_dir, StreamRunner(f"{work_dir}/checkpoint")
