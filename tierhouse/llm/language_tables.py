"""Join-based fitting and scoring for Kneser-Ney character models too large for task memory.

Each n-gram is encoded as a binary value with four bytes per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log,
    posexplode,
    substring,
    transform,
    try_element_at,
)

from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import materialize_as_parquet

# Unigrams back off to a uniform distribution over the characters of one Unicode plane.
UNSEEN_PROBABILITY = 2.0**-16
_CHARACTER_BYTES = 4


@dataclass(frozen=True)
class ModelTable:
    """Per-language models stored in a DataFrame. Iterating yields the language names.

    Each row of ``values`` holds a language-to-value map for one ``part`` of an n-gram. Each n-gram
    order, starting at 1, has one ``slot`` for discounted probabilities, followed by one for context
    backoff weights.
    """

    order: int
    languages: tuple[str, ...]
    values: DataFrame

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def __len__(self) -> int:
        return len(self.languages)

    @classmethod
    def from_counts(cls, counts: DataFrame, order: int) -> ModelTable:
        """Fit models from the ``count`` of each distinct ``language`` and ``gram``."""
        n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
        discount = (n1 / (n1 + 2 * n2)).alias("discount")
        slot_dfs = []
        for size in range(order, 0, -1):
            discounts = counts.groupBy("language").agg(discount)
            context = substring("gram", 1, _CHARACTER_BYTES * (size - 1))
            ngrams = counts.join(broadcast(discounts), "language").withColumn(
                "context", context
            )
            context_totals = ngrams.groupBy("language", "context").agg(
                expr("sum(count) AS total"),
                expr("max(discount) * count(*) AS held_back"),
            )
            ngram_stats = lookup_join(
                ngrams, context_totals, ["language", "context"], "inner"
            )
            slot_dfs[:0] = [
                ngram_stats.selectExpr(
                    "language", "gram part", "(count - discount) / total value"
                ),
                context_totals.selectExpr(
                    "language", "context part", "held_back / total value"
                ),
            ]
            if size > 1:
                suffix = expr(f"substring(gram, {_CHARACTER_BYTES + 1}) AS gram")
                counts = materialize_as_parquet(
                    counts.groupBy("language", suffix).count()
                )

        indexed_dfs = (
            df.withColumn("slot", lit(slot)) for slot, df in enumerate(slot_dfs)
        )
        language_map = expr(
            "map_from_entries(collect_list(struct(language, value))) AS value"
        )
        values = (
            reduce(DataFrame.union, indexed_dfs)
            .groupBy("slot", "part")
            .agg(language_map)
        )
        languages = sorted(
            name for name, in counts.select("language").distinct().collect()
        )
        return cls(order, tuple(languages), materialize_as_parquet(values))

    def entropies(self, ngram_counts: DataFrame) -> DataFrame:
        """Compute ``entropies`` and ``length`` per ``text`` from the ``count`` of each ``gram``."""
        ngram_counts = materialize_as_parquet(ngram_counts)
        surprisals = self._surprises(ngram_counts.select("gram").distinct())
        entropy_exprs = (
            expr(f"sum(count * nats[{i}]) / sum(count)") for i in range(len(self))
        )
        return (
            lookup_join(ngram_counts, surprisals, ["gram"], "inner")
            .groupBy("text")
            .agg(
                array(*entropy_exprs).alias("entropies"), F.sum("count").alias("length")
            )
        )

    def _surprises(self, ngrams: DataFrame) -> DataFrame:
        """Compute each model's surprisal (``nats``) for the last character of each n-gram."""
        parts = [
            substring("gram", -_CHARACTER_BYTES * size, _CHARACTER_BYTES * length)
            for size in range(1, self.order + 1)
            for length in (size, size - 1)
        ]
        slots = range(len(parts))
        lookup_keys = ngrams.select(
            "gram", posexplode(array(*parts)).alias("slot", "part")
        )
        pivot_exprs = (
            expr(f"first(if(slot = {slot}, value, NULL), true) _{slot}")
            for slot in slots
        )

        def compute_surprisal(language: Column) -> Column:
            prob = lit(UNSEEN_PROBABILITY)
            for slot in slots[::2]:
                discounted, backoff = (
                    try_element_at(f"_{i}", language) for i in (slot, slot + 1)
                )
                prob = (
                    coalesce(discounted, lit(0.0)) + coalesce(backoff, lit(1.0)) * prob
                )
            return -log(prob)

        return (
            lookup_join(lookup_keys, self.values, ["slot", "part"])
            .groupBy("gram")
            .agg(*pivot_exprs)
            .select(
                "gram",
                transform(lit(list(self.languages)), compute_surprisal).alias("nats"),
            )
        )
