"""Storage paths and table definitions for the lake's layers."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from tierhouse.listings import BRONZE_SCHEMA, GOLD_SCHEMA, LANDING_SCHEMA, SILVER_SCHEMA
from tierhouse.operators.changes import Transform
from tierhouse.sources.published import PublishedTable
from tierhouse.sources.tables import HistoryTable, Table

PARTITION_COLUMN = "country"


@dataclass(frozen=True)
class LakePaths:
    """Table paths for a daily run. ``quarantine`` is only required to quarantine or reject rows."""

    landing: str
    bronze: str
    silver: str
    gold: str
    quarantine: str | None = None

    @classmethod
    def under(cls, root: str) -> LakePaths:
        """Build paths with one subdirectory of ``root`` per layer."""
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})


@dataclass(frozen=True)
class Scope:
    """Listings a run may modify: ``narrow`` filters to them; ``settled`` directories hold none."""

    narrow: Transform
    settled: frozenset[str]


FULL_SCOPE = Scope(lambda df: df, frozenset())


def report_path(table_path: str, name: str) -> str:
    """Return the path of a named report under the table's directory."""
    return f"{table_path.rstrip('/')}/reports/{name}"


def landing_table(spark: SparkSession, path: str) -> Table:
    """Return the landing table: records from the latest download, stored as JSON Lines."""
    return Table(spark, path, LANDING_SCHEMA, file_format="json")


def bronze_table(spark: SparkSession, path: str) -> HistoryTable:
    """Return the bronze table: the raw version history of all listings."""
    return HistoryTable(spark, path, BRONZE_SCHEMA, PARTITION_COLUMN)


def silver_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table: the cleaned current listings."""
    return Table(spark, path, SILVER_SCHEMA, PARTITION_COLUMN)


def gold_table(spark: SparkSession, path: str) -> PublishedTable:
    """Return the gold table: listing counts by location and type."""
    return PublishedTable(spark, path, GOLD_SCHEMA, PARTITION_COLUMN)


LAYERS = {"bronze": bronze_table, "silver": silver_table, "gold": gold_table}
