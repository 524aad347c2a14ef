"""History and count operators applied to datasets other than the business directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tierhouse.operators.counts import COUNT, count_by
from tierhouse.operators.history import HistorySpec, build_history

USER_STATE_SPEC = HistorySpec(key="user_id", tracked=("event_type",))


def build_user_state_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's last event type per day, versioned at midnight."""
    dated_events = events.dropna(subset="ts").withColumn(
        "day", col("ts").cast("date").cast("timestamp_ntz")
    )
    return build_history(
        dated_events, USER_STATE_SPEC, "day", ["ts", "event_id", "event_type"]
    )


def count_order_lines_by_location(
    line_items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Count order lines by customer region, nation, market segment and return flag.

    Line items are shuffled once, for the join with orders. Counts are pre-aggregated before the
    later joins, so a high-volume customer contributes only one row per flag.
    """

    def sum_counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "l_returnflag").agg(F.sum(COUNT).alias(COUNT))

    order_lines = line_items.join(orders, expr("l_orderkey = o_orderkey"))
    customer_counts = count_by(order_lines, ["o_custkey", "l_returnflag"])
    nation_counts = sum_counts(
        customer_counts.join(customers, expr("o_custkey = c_custkey")),
        "c_nationkey",
        "c_mktsegment",
    )
    enriched_counts = nation_counts.join(
        nations, expr("c_nationkey = n_nationkey")
    ).join(regions, expr("n_regionkey = r_regionkey"))
    return sum_counts(enriched_counts, "r_name", "n_name", "c_mktsegment").toDF(
        "country", "state", "segment", "flag", COUNT
    )
