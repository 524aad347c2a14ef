import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, zeroifnull

from tests.support import assert_same_rows, create_df
from tierhouse.operators import running

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "key string, at long, value long"


@pytest.fixture
def rows() -> list[dict]:
    """Generate rows skewed toward two hot keys so that each spans several range partitions."""
    choice = random.Random(1).choice
    keys = ["hot"] * 30 + [None] * 15 + list("abcdefghij")
    return [
        {"key": choice(keys), "at": i, "value": choice([None, *range(-20, 20)])}
        for i in range(600)
    ]


@pytest.mark.parametrize("hot", [True, False])
@pytest.mark.parametrize("keys", [["key"], []])
def test_aggregates_match_native_window_functions(spark, rows, keys, hot):
    df = create_df(spark, rows, SCHEMA)
    order_col = col("at")
    value_col = col("value")
    actual_df = running.with_window_aggregates(
        df,
        keys,
        [desc("at")],
        hot,
        sum=running.sum_before(value_col),
        min=running.min_before(value_col),
        max=running.max_overall(value_col),
        all=running.sum_overall(value_col),
        previous=running.previous(-order_col),
        following=running.following(-order_col),
    )
    partition_window = Window.partitionBy(*keys)
    ordered_window = partition_window.orderBy(desc("at"))
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {
            "sum": zeroifnull(F.sum(value_col).over(preceding_window)),
            "min": F.min(value_col).over(preceding_window),
            "max": F.max(value_col).over(partition_window),
            "all": F.sum(value_col).over(partition_window),
            "previous": lag(-order_col).over(ordered_window),
            "following": lead(-order_col).over(ordered_window),
        }
    )
    assert_same_rows(actual_df, expected_df)


def test_percentiles_use_nearest_rank(spark, rows):
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    expected = []
    for key in {row["key"] for row in rows}:
        values = sorted(
            row["value"]
            for row in rows
            if row["key"] == key and row["value"] is not None
        )
        percentile_values = {
            name: values[math.ceil(p * len(values) / 100) - 1]
            for name, p in percentiles.items()
        }
        expected.append(
            {"key": key, "count": len(values), "sum": sum(values), **percentile_values}
        )
    actual_df = running.exact_percentiles(
        create_df(spark, rows, SCHEMA), ["key"], "value", percentiles
    )
    assert_same_rows(actual_df, expected)
