"""Integrity checks, change logs and daily metrics over the bronze SCD Type 2 history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    nullif,
    struct,
    trim,
)

from tierhouse.functions.rows import digest
from tierhouse.functions.times import (
    date_range,
    hours_interval,
    last_day_before,
    seconds_between,
)
from tierhouse.listings import ATTRIBUTES, HISTORY_SPEC, KEY, LOCATION_COLUMNS, cleaned
from tierhouse.operators.counts import sum_where
from tierhouse.operators.history import END, START, is_open
from tierhouse.operators.keyed import repartition_unless_skewed, has_hot_key
from tierhouse.operators.running import following, with_window_aggregates
from tierhouse.operators.successions import value_changes


def audit_integrity(bronze: DataFrame) -> DataFrame:
    """Audit each id for gaps, overlaps and open-row errors from aborted runs or duplicate keys."""
    keyed_versions = bronze.filter(isnotnull(KEY))
    is_skewed = has_hot_key(keyed_versions, [KEY])
    row_hashes = repartition_unless_skewed(
        keyed_versions.select(KEY, START, END, digest(ATTRIBUTES).alias("row")),
        [KEY],
        is_skewed,
    )
    intervals = row_hashes.groupBy(KEY, START, END).agg(
        count("*").alias("rows"), count_distinct("row").alias("different")
    )
    order_by = [START, asc_nulls_last(END)]
    overlaps_next = isnotnull("next_start") & (
        is_open() | (col(END) > col("next_start"))
    )
    longest_gap = F.max(seconds_between(END, "next_start")).cast("double")
    audit = (
        with_window_aggregates(
            intervals, [KEY], order_by, is_skewed, next_start=following(col(START))
        )
        .groupBy(KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            sum_where(is_open(), "rows").alias("open_rows"),
            sum_where(col(END) <= col(START), "rows").alias("bad_intervals"),
            F.sum(col("rows") - col("different")).alias("repeated_rows"),
            count_if(overlaps_next).alias("overlaps"),
            greatest(longest_gap, lit(0.0)).alias("max_gap_seconds"),
        )
    )
    violation_count = col("bad_intervals") + col("repeated_rows") + col("overlaps")
    return audit.withColumn("sound", (col("open_rows") == 1) & (violation_count == 0))


def get_column_changes(bronze: DataFrame) -> DataFrame:
    """Return a column-level change log for each listing, using the merge's comparison rules."""
    return (
        value_changes(bronze, KEY, {name: col(name) for name in ATTRIBUTES})
        .filter(HISTORY_SPEC.differs(col("field"), col("old"), col("new")))
        .select(KEY, START, "field", "old", "new")
        .withColumnsRenamed(
            {START: "changed_at", "old": "old_value", "new": "new_value"}
        )
    )


def type_transitions(bronze: DataFrame) -> DataFrame:
    """Count each type transition and compute its share of all transitions from the source type."""
    transition_counts = (
        value_changes(bronze, KEY, {"type": trim("brewery_type")})
        .groupBy(col("old").alias("from_type"), col("new").alias("to_type"))
        .agg(F.sum("pairs").alias("transitions"), count_distinct(KEY).alias("listings"))
    )
    from_type_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return transition_counts.withColumn("share", col("transitions") / from_type_total)


def location_moves(bronze: DataFrame) -> DataFrame:
    """Count moves between each pair of fully populated locations, with the latest move time."""
    move_columns = {
        f"{prefix}_{name}": col(side)[name]
        for prefix, side in (("from", "old"), ("to", "new"))
        for name in LOCATION_COLUMNS
    }
    return (
        value_changes(bronze, KEY, {"place": struct(*cleaned(*LOCATION_COLUMNS))})
        .withColumns(
            {name: nullif(column, lit("")) for name, column in move_columns.items()}
        )
        .dropna(subset=list(move_columns))
        .groupBy(*move_columns)
        .agg(
            F.sum("pairs").alias("moves"),
            count_distinct(KEY).alias("listings"),
            F.max(START).alias("last_moved_at"),
        )
    )


def compute_daily_churn(
    bronze: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count new ids and versions opened, closed and open at end of day for each day in a range."""
    range_start = lit(first_day)
    range_end = lit(last_day)
    day = col("day")
    valid_from = col("began")
    valid_to = col("ended")
    # Pre-aggregate versions by start and end date, so only counts are exploded into daily rows.
    interval_counts = bronze.groupBy(
        col(START).cast("date").alias("began"), col(END).cast("date").alias("ended")
    ).count()
    covered_days = date_range(
        greatest(least(valid_from, valid_to), range_start),
        least(greatest(valid_from, coalesce(valid_to, range_end)), range_end),
    )
    new_ids = (
        bronze.filter(isnotnull(KEY))
        .groupBy(KEY)
        .agg(F.min(START).cast("date").alias("day"))
        .filter(day.between(range_start, range_end))
        .select("day", lit(True).alias("debut"))
    )
    all_days = explode(date_range(range_start, range_end)).alias("day")
    date_spine = bronze.sparkSession.range(1).select(all_days)
    return (
        interval_counts.withColumn("day", explode(covered_days))
        .unionByName(new_ids, allowMissingColumns=True)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            sum_where(valid_from == day).alias("opened"),
            sum_where(valid_to == day).alias("closed"),
            count("debut").alias("new_ids"),
            sum_where(
                (valid_from <= day) & (valid_to.isNull() | (valid_to > day))
            ).alias("open_at_end"),
        )
    )


def compute_daily_counts(
    bronze: DataFrame, first_day: date, last_day: date, hour: int = 12
) -> DataFrame:
    """Count the versions valid at ``hour`` on each day in a range, by country, state and type."""
    dimensions = ("country", "state", "brewery_type")
    first_valid_day = date_add(last_day_before(col(START) - hours_interval(hour)), 1)
    last_valid_day = last_day_before(col(END) - hours_interval(hour))
    # Pre-aggregate versions by date range, so only counts are exploded into daily rows.
    interval_counts = bronze.groupBy(
        *cleaned(*dimensions),
        greatest(first_valid_day, lit(first_day)).alias("first"),
        least(last_valid_day, lit(last_day)).alias("last"),
    ).count()
    return (
        interval_counts.withColumn(
            "day", explode(date_range(col("first"), col("last")))
        )
        .groupBy("day", *dimensions)
        .agg(F.sum("count").alias("count"))
    )
