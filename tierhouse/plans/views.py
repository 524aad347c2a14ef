"""SQL views over the stored layers, and a drill-through from a country's counts to its listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.lake import LAYERS

_DRILL_THROUGH_SQL = """
WITH types AS (SELECT * FROM gold WHERE country <=> :country),
states AS (SELECT state, sum(count) AS state_count FROM types GROUP BY state),
path AS (
    SELECT t.state, city, brewery_type, state_count, count AS type_count,
        sum(count) OVER (PARTITION BY t.state, city) AS city_count
    FROM types t JOIN states s ON t.state <=> s.state
)
SELECT s.id, s.name, s.country, s.state, s.city, s.brewery_type,
    (SELECT sum(count) FROM types) AS country_count, state_count, city_count, type_count
FROM silver s
LEFT JOIN path p ON s.state <=> p.state AND s.city <=> p.city AND s.brewery_type <=> p.brewery_type
WHERE s.country <=> :country
"""


def register_layer_views(spark: SparkSession, **paths: str | None) -> None:
    """Register the layers at the given paths as the temp views ``bronze``, ``silver`` and ``gold``.

    Each view is pinned to its table's current version. Any filter on ``country`` prunes partitions.
    """
    for layer, path in paths.items():
        if path:
            LAYERS[layer](spark, path).read().createOrReplaceTempView(layer)


def drill_through(spark: SparkSession, country: str | None) -> DataFrame:
    """Query the views for a country's listings (exact match), each with its gold rollup counts."""
    return spark.sql(_DRILL_THROUGH_SQL, {"country": country})
