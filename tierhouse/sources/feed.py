"""The feed: landed records waiting to be merged, with one snapshot per run time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tierhouse.errors import EmptyDataError, JobError
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import BATCH_TS, FEED_SCHEMA, RECORD_NO
from tierhouse.sources.tables import JSON_WRITE_OPTIONS

# More than ten years of hourly runs. A feed with more snapshots is rejected.
MAX_SNAPSHOTS = 100_000


@dataclass(frozen=True)
class Snapshot:
    """The feed records that belong to one scheduled run."""

    feed: DataFrame
    run_time: datetime
    first_record: int
    last_record: int

    @property
    def records(self) -> DataFrame:
        # Spark cannot skip Parquet row groups by TIMESTAMP_NTZ, but it can by record number.
        in_range = col(RECORD_NO).between(self.first_record, self.last_record)
        return self.feed.filter(
            in_range & (col(BATCH_TS) == timestamp_ntz_lit(self.run_time))
        )


def list_snapshots(feed_df: DataFrame) -> list[Snapshot]:
    """Return the snapshots of a feed, oldest first. There is one per scheduled run."""
    ranges_df = feed_df.groupBy(BATCH_TS).agg(F.min(RECORD_NO), F.max(RECORD_NO))
    if len(ranges := ranges_df.take(MAX_SNAPSHOTS + 1)) > MAX_SNAPSHOTS:
        raise JobError(
            f"The feed has over {MAX_SNAPSHOTS} values of {BATCH_TS}; it should name runs"
        )
    return [Snapshot(feed_df, *row) for row in sorted(ranges)]


def get_snapshot(feed_df: DataFrame, index: int) -> Snapshot:
    """Return the snapshot at ``index`` (0 is oldest, -1 is latest). Fails if the feed is empty."""
    if snapshots := list_snapshots(feed_df):
        return snapshots[index]
    raise EmptyDataError("The feed holds no snapshot")


def write_landing_json(records_df: DataFrame, folder: str) -> None:
    """Append feed records to a landing folder as JSON Lines files."""
    records_df.to(FEED_SCHEMA).write.mode("append").options(**JSON_WRITE_OPTIONS).json(
        folder
    )


def read_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read feed records from a landing folder. A malformed file fails the job."""
    return spark.read.schema(FEED_SCHEMA).json(folder, mode="FAILFAST")


def stream_json(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed records from a landing folder, reading each file once."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.json(folder, mode="FAILFAST")
