"""Input tables, each stored in a data folder as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.listings import BRONZE_SCHEMA, FEED_SCHEMA, SILVER_SCHEMA
from tierhouse.sources.api import REQUEST_LOG_SCHEMA
from tierhouse.sources.run_log import CATALOG_SCHEMA, RUN_SCHEMA


@dataclass(frozen=True)
class ParquetInput:
    """A Parquet file or folder. If no schema is declared, it is inferred from the files."""

    name: str
    schema: StructType | None = None

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.load(self.path(data_dir), "parquet", self.schema)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table's files as a stream."""
        # The file stream source rejects a single file's path, but accepts a glob that matches it.
        return spark.readStream.schema(self.schema).parquet(
            f"{data_dir}/{{{self.name}.parquet}}"
        )


API_PAGES = ParquetInput("api_pages", REQUEST_LOG_SCHEMA)
FEED = ParquetInput("brewery_feed", FEED_SCHEMA)
BRONZE = ParquetInput("brewery_bronze", BRONZE_SCHEMA)
SILVER = ParquetInput("brewery_silver", SILVER_SCHEMA)
RUNS = ParquetInput("dag_run", RUN_SCHEMA)
CATALOG = ParquetInput("dag_catalog", CATALOG_SCHEMA)
