"""Field-level change detection between consecutive versions of a key in a history table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count_distinct,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from tierhouse.functions.rows import digest, pack_struct
from tierhouse.operators.history import START
from tierhouse.operators.keyed import (
    repartition_unless_skewed,
    has_hot_key,
    lookup_join,
)
from tierhouse.operators.running import previous, with_window_aggregates
from tierhouse.runtime import materialize, materialize_and_measure


def value_changes(
    history: DataFrame, key: str, fields: Mapping[str, Column]
) -> DataFrame:
    """Compare a key's distinct rows at each start time with those at its next start time.

    ``fields`` are named expressions of the same type. The result has the key, the later start, the
    name as ``field``, the differing ``old`` and ``new`` values, and the number of row ``pairs``
    that show that change.

    Nearly every start has one row, which a window compares with the previous one. A corrupt history
    can have any number of rows per start. Those are counted by value to avoid pairing every row.
    """
    versions = history.filter(isnotnull(key)).withColumn(
        "_values", array(*fields.values())
    )
    transitions = materialize(
        _find_transitions(versions.select(key, START, "_values"), key)
    )
    changes = transitions.filter("NOT _crowded").selectExpr(
        key, START, "inline(_changes)", "1L AS pairs"
    )

    endpoints_expr = f"stack(2, false, _earlier, true, {START}) AS (_later, {START})"
    endpoints = materialize_and_measure(
        transitions.filter("_crowded").selectExpr(
            key, f"{START} AS _step", endpoints_expr
        )
    )
    if endpoints.count:
        hashed_rows = versions.select(
            key, START, "_values", digest(history.columns).alias("_row")
        )
        changes = changes.unionByName(
            _count_transition_changes(
                hashed_rows.join(endpoints.join_side, [key, START]), key
            )
        )
    return changes.withColumn("field", get(lit(list(fields)), "field"))


def _find_transitions(df: DataFrame, key: str) -> DataFrame:
    """Return transitions between starts that change a value or have multiple rows on either side."""
    hot = has_hot_key(df, [key])
    starts = (
        repartition_unless_skewed(df, [key], hot)
        .groupBy(key, START)
        .agg(expr("min(_values) AS _values"), expr("count(*) > 1 AS _crowded"))
    )
    previous_version = previous(pack_struct(START, "_crowded", "_values"))
    changes_expr = """filter(
        transform(_values, (new, i) -> struct(i AS field, _before._values[i] AS old, new AS new)),
        change -> change.old IS DISTINCT FROM change.new
    )"""
    return (
        with_window_aggregates(starts, [key], [START], hot, _before=previous_version)
        .filter("_before IS NOT NULL")
        .withColumn("_crowded", expr("_crowded OR _before._crowded"))
        .filter("_crowded OR _values != _before._values")
        .selectExpr(
            key,
            START,
            f"_before.{START} AS _earlier",
            "_crowded",
            f"{changes_expr} _changes",
        )
    )


def _count_transition_changes(df: DataFrame, key: str) -> DataFrame:
    """Count each transition's value changes from the rows at its earlier and ``_later`` starts."""
    counts = materialize(
        df.selectExpr("*", "posexplode(_values) AS (field, value)")
        .groupBy(key, "_step", "field", "value", "_later")
        .agg(count_distinct("_row").alias("rows"))
    )
    join_keys = [key, START, "field"]
    old = counts.filter("NOT _later").drop("_later").toDF(*join_keys, "old", "old_rows")
    new = counts.filter("_later").drop("_later").toDF(*join_keys, "new", "new_rows")
    # Salt the join by new value to spread a skewed transition across many tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new = new.withColumn("_share", pmod(xxhash64("new"), lit(num_partitions)))
    old = lookup_join(
        old, new.select(*join_keys, "_share").distinct(), join_keys, "inner"
    )
    old, new = (
        side.repartition(num_partitions, *join_keys, "_share") for side in (old, new)
    )
    return (
        old.join(new.hint("merge"), [*join_keys, "_share"])
        .filter("old IS DISTINCT FROM new")
        .selectExpr(*join_keys, "old", "new", "old_rows * new_rows AS pairs")
    )
