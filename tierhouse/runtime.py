"""Spark session setup, and materialization of intermediate results in a shared folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.functions.rows import estimate_size_bytes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
PARTITION_DISCOVERY_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One daily run generates more classes than fit in the default cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no jars, and generated code compiles much faster without a class loader for them.
    "spark.sql.artifact.isolation.enabled": "false",
    # Listing a table's few hundred folders on the driver is faster than launching a Spark job.
    PARTITION_DISCOVERY_THRESHOLD_KEY: "512",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class TuningThreshold:
    """A threshold that a session setting can override. It affects performance, never results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum in-memory size of a broadcast join side, and maximum rows of one key in a single task.
BROADCAST_BYTES = TuningThreshold("spark.tierhouse.broadcastBytes", 32 << 20)
HOT_KEY_ROWS = TuningThreshold("spark.tierhouse.hotKeyRows", 1_000_000)
# Maximum number of graph edges that a task holds at a time.
EDGES_PER_TASK = TuningThreshold("spark.tierhouse.edgesPerTask", 1_000_000)
# Files below this size are compacted.
SMALL_FILE_BYTES = TuningThreshold("spark.tierhouse.smallFileBytes", 16 << 20)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the settings that the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, setting: str) -> Iterator[None]:
    """Apply one of ``SESSION_SETTINGS`` within a block, unless the session already sets it."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, SESSION_SETTINGS[setting])
    try:
        yield
    finally:
        spark.conf.unset(setting)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    Only a local session falls back to a temporary folder when the setting is absent.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tierhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/tierhouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but via Parquet, for loops that join their own results.

    A checkpoint inherits Spark's size estimate, which each self-join multiplies by itself until
    computing the estimate takes longer than the job. Parquet files report their actual size.
    """
    path = new_work_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialized DataFrame and its row count. ``join_side`` is broadcast only if ``small``."""

    rows: DataFrame
    count: int
    join_side: DataFrame
    small: bool
    empty: bool


def materialize_and_measure(
    df: DataFrame, counting: Column | None = None, unjoined: Sequence[str] = ()
) -> MeasuredFrame:
    """Materialize a DataFrame, estimating its size and counting its rows in the same pass.

    If ``counting`` is given, only rows that match it are counted. The ``unjoined`` columns are
    excluded from the join side and from the size estimate.
    """
    count_expr = F.count("*") if counting is None else count_if(counting)
    size_expr = F.sum(
        estimate_size_bytes(field for field in df.schema if field.name not in unjoined)
    )
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("count"), size_expr.alias("size"))
    )
    metrics = observation.get
    can_broadcast = (metrics["size"] or 0) <= BROADCAST_BYTES.of(df.sparkSession)
    join_df = materialized_df.drop(*unjoined) if unjoined else materialized_df
    hinted_df = join_df.hint("broadcast" if can_broadcast else "merge")
    return MeasuredFrame(
        materialized_df,
        metrics["count"],
        hinted_df,
        can_broadcast,
        metrics["size"] is None,
    )


def is_empty(df: DataFrame) -> bool:
    """Return whether ``df`` has no rows. ``DataFrame.isEmpty`` would start a task per partition."""
    return not df.select().take(1)


def create_report_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small job report without starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
