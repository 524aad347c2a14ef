"""Location count views for reporting tools. Silver values are used without further cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, min_by, struct

from tierhouse.functions.text import fold_spelling
from tierhouse.listings import GOLD_DIMENSIONS, LOCATION_COLUMNS
from tierhouse.operators.counts import count_by, roll_up
from tierhouse.operators.keyed import lookup_join

# Listing types that get their own column in the pivoted table.
KNOWN_TYPES = (
    "micro",
    "brewpub",
    "planning",
    "regional",
    "closed",
    "contract",
    "taproom",
    "nano",
    "large",
    "bar",
)


def rollup_counts(silver: DataFrame) -> DataFrame:
    """Count listings at every rollup level, from the grand total (0) down to city and type (4)."""
    return roll_up(count_by(silver, GOLD_DIMENSIONS), GOLD_DIMENSIONS)


def pivot_types_by_state(
    silver: DataFrame, types: Sequence[str] = KNOWN_TYPES
) -> DataFrame:
    """Return one row per state with counts for each of ``types``, other types and null types."""
    brewery_type = col("brewery_type")
    return silver.groupBy("country", "state").agg(
        *(count_if(brewery_type == name).alias(f"n_{name}") for name in types),
        count_if(~brewery_type.isin(*types)).alias("n_other"),
        count_if(brewery_type.isNull()).alias("n_unknown"),
        count("*").alias("total"),
    )


def get_top_cities(silver: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return each country's top cities with their share of its listings. Ties share a rank."""
    city_counts = count_by(
        silver.dropna(subset=["country", "city"]), LOCATION_COLUMNS, "listings"
    )
    # Rank distinct counts instead of cities: n listings yield fewer than sqrt(2n) distinct counts.
    size_histogram = count_by(city_counts, ["country", "listings"], "cities")
    country_window = Window.partitionBy("country")
    cumulative_cities = F.sum("cities").over(country_window.orderBy(desc("listings")))
    country_total = F.sum(col("listings") * col("cities")).over(country_window)
    ranked = size_histogram.select(
        "country",
        "listings",
        (cumulative_cities - col("cities") + 1).alias("city_rank"),
        (col("listings") / country_total).alias("share"),
    ).filter(col("city_rank") <= max_rank)
    return lookup_join(
        city_counts, ranked, ["country", "listings"], "inner"
    ).withColumn("city_rank", col("city_rank").cast("int"))


def map_spelling_variants(silver: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent variant with the same letters and digits."""
    spellings = count_by(
        silver.dropna(subset="city"), LOCATION_COLUMNS, "listings"
    ).withColumn("folded", fold_spelling("city"))
    city_keys = ["country", "state", "folded"]
    canonical_cities = spellings.groupBy(*city_keys).agg(
        min_by("city", struct(-col("listings"), "city")).alias("canonical_city"),
        F.sum("listings").alias("merged_listings"),
    )
    return lookup_join(spellings, canonical_cities, city_keys, "inner").drop("folded")
