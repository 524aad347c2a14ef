"""Schemas and JDBC readers for the scheduler's run log and job catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

RUN_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("dag_id", StringType())
    .add("execution_date", TimestampNTZType())
    .add("state", StringType())
    .add("run_type", StringType())
    .add("start_date", TimestampNTZType())
    .add("end_date", TimestampNTZType())
)
CATALOG_SCHEMA = (
    StructType()
    .add("dag_id", StringType())
    .add("is_active", BooleanType())
    .add("owners", StringType())
    .add("last_parsed_time", TimestampNTZType())
    .add("schedule_interval", StringType())
)


@dataclass(frozen=True)
class SchedulerDatabase:
    """A JDBC connection to the scheduler's database.

    ``options`` are passed to Spark's JDBC source, for example the user and password. Filters
    and projections on the returned DataFrames are pushed down to the database.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    run_table: str = "dag_run"
    catalog_table: str = "dag"
    connections: int = 8
    fetch_size: int = 10_000

    def runs(self, spark: SparkSession) -> DataFrame:
        """Read the run log over parallel connections, partitioned by run id range."""
        bounds_query = (
            f"SELECT MIN(id) AS lowest, MAX(id) AS highest FROM {self.run_table}"
        )
        min_id, max_id = (
            self._reader(spark).option("query", bounds_query).load().first()
        )
        reader = self._reader(spark).option("dbtable", self.run_table)
        if min_id is not None:
            reader = reader.options(
                partitionColumn="id",
                lowerBound=min_id,
                upperBound=max_id,
                numPartitions=self.connections,
            )
        return _cast_to_schema(reader.load(), RUN_SCHEMA)

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Read the job catalog, which has one row per deployed job."""
        return _cast_to_schema(
            self._reader(spark).load(dbtable=self.catalog_table), CATALOG_SCHEMA
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {
            "url": self.url,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": "true",
        }
        return spark.read.format("jdbc").options(**{**defaults, **self.options})


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    return rows.select(
        *(F.col(col.name).cast(col.dataType).alias(col.name) for col in schema)
    )
