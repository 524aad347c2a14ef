"""Duplicate detection for businesses listed under multiple ids, which inflate the gold counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    trim,
    when,
    xxhash64,
)

from tierhouse.listings import KEY, LOCATION_COLUMNS
from tierhouse.operators.components import connected_components
from tierhouse.operators.keyed import lookup_join
from tierhouse.operators.similarity import find_similar_pairs
from tierhouse.runtime import materialize, materialize_and_measure

# Placeholder URLs shared by unrelated listings that have no website of their own.
PLACEHOLDER_WEBSITES = ("https://pages.example/",)

_SALT_BUCKETS = 64


def find_similar_name_pairs(silver: DataFrame) -> DataFrame:
    """Return id pairs in the same city whose lowercased names are within edit distance 2."""
    required_columns = (KEY, "name", *LOCATION_COLUMNS)
    listings = materialize(
        silver.select(
            *(nullif(col(name), lit("")).alias(name) for name in required_columns)
        )
        .dropna()
        .withColumn("name", lower("name"))
        .distinct()
    )
    # Match names before joining ids, so a name shared by many ids is compared only once.
    duplicate_names = (
        listings.groupBy(*LOCATION_COLUMNS, "name").count().filter(col("count") > 1)
    )
    matches = find_similar_pairs(listings, LOCATION_COLUMNS, "name").union(
        duplicate_names.select(*LOCATION_COLUMNS, "name", "name", lit(0))
    )
    ids_a, ids_b = (
        listings.withColumnsRenamed({"name": f"text_{side}", KEY: side})
        for side in "ab"
    )
    # Salt the join key to spread the pairs for a very common name across many tasks.
    ids_b = ids_b.withColumn("share", pmod(xxhash64("b"), lit(_SALT_BUCKETS)))
    return (
        matches.join(ids_b.drop("b").distinct(), [*LOCATION_COLUMNS, "text_b"])
        .join(ids_a, [*LOCATION_COLUMNS, "text_a"])
        .join(ids_b.hint("merge"), [*LOCATION_COLUMNS, "text_b", "share"])
        .filter(col("a") != col("b"))
        .groupBy(least("a", "b").alias("id_a"), greatest("a", "b").alias("id_b"))
        .agg(F.min("edits").alias("edits"))
    )


def cluster_by_contact(
    silver: DataFrame, placeholder_websites: Sequence[str] = PLACEHOLDER_WEBSITES
) -> DataFrame:
    """Cluster ids transitively by shared phone or website. Unlinked ids form singleton clusters."""
    listings = silver.filter(isnotnull(KEY))
    website = trim("website_url")
    valid_contacts = array(
        when(col("phone").rlike("[1-9]"), col("phone")),
        when(~website.isin("", *placeholder_websites), website),
    )
    contacts = listings.select(
        col(KEY).alias("a"), posexplode(valid_contacts).alias("kind", "contact")
    )
    # Link each id to the smallest id with the same contact: one edge per id, not one per pair.
    min_ids = materialize_and_measure(
        contacts.dropna()
        .groupBy("kind", "contact")
        .agg(nullif(F.min("a"), F.max("a")).alias("b"))
        .dropna()
    )
    edges = lookup_join(
        contacts.dropna(), min_ids.join_side, ["kind", "contact"], "inner"
    )
    clusters = connected_components(edges).withColumnRenamed("node", KEY)
    return (
        listings.select(KEY)
        .distinct()
        .join(clusters, KEY, "left")
        .select(
            KEY,
            coalesce("component", KEY).alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )
