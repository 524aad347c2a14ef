"""Predict a listing's type from the words in its name, using naive Bayes.

The model is a table of words and types that names are joined to, so there is no limit on the
vocabulary size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    zeroifnull,
)

from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import materialize_and_measure

TYPE = "brewery_type"

# Smoothing pseudo-count added to each word, split across the types in proportion to their priors.
# A word that occurs in only one name, such as a founder's surname, then carries little weight.
_TYPICAL_OCCURRENCES = 4


def predict_types(train_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``predicted_type`` and its probability, ``confidence``.

    A name without a known word gets the most common type. Both columns are null only if there is
    no labelled training data.
    """
    labelled_df = train_df.filter(isnotnull(TYPE))
    type_counts = materialize_and_measure(
        labelled_df.groupBy(TYPE).agg(count("*").alias("listings"))
    )
    total, most_common = type_counts.rows.agg(
        F.sum("listings"), F.max(struct("listings", TYPE))
    ).first()
    if not total:
        null_columns = ("string(NULL) AS predicted_type", "double(NULL) AS confidence")
        return listings.selectExpr("*", *null_columns)

    prior = col("listings") / total
    word_counts = (
        labelled_df.select(_explode_name_words(), TYPE).groupBy("word", TYPE).count()
    )
    word_weights = word_counts.join(type_counts.join_side, TYPE).select(
        "word",
        TYPE,
        prior.alias("prior"),
        log1p(col("count") / (_TYPICAL_OCCURRENCES * prior)).alias("lift"),
    )
    name_words = (
        listings.select("name").distinct().select("name", _explode_name_words())
    )
    # Types that share no word with a name keep their prior, and so need no row.
    scores = (
        lookup_join(name_words, word_weights, ["word"], "inner")
        .groupBy("name", TYPE, "prior")
        .agg((log("prior") + F.sum("lift")).alias("score"))
        .withColumn("top", F.max("score").over(Window.partitionBy("name")))
    )
    predictions = scores.groupBy("name", "top").agg(
        F.max(struct("score", TYPE)).alias("_best"),
        expr("top + ln(sum(exp(score - top)) + (1 - sum(prior)) * exp(-top)) AS _all"),
    )

    baseline_score = lit(math.log(most_common.listings / total)).alias("score")
    best = greatest("_best", struct(baseline_score, lit(most_common[TYPE]).alias(TYPE)))
    confidence = least(exp(best["score"] - zeroifnull("_all")), lit(1.0))
    return lookup_join(listings, predictions.drop("top"), ["name"]).select(
        *listings.columns,
        best[TYPE].alias("predicted_type"),
        confidence.alias("confidence"),
    )


def _explode_name_words() -> Column:
    """Explode the full name into one row per distinct lowercase word."""
    words = regexp_extract_all(lower("name"), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return explode(array_distinct(words)).alias("word")
