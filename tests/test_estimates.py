"""Check the approximate reports against exact counts and their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import day, read_table
from tierhouse.analytics import estimates
from tierhouse.analytics.queries import approx_distinct_ids, approx_heavy_cities
from tierhouse.functions.times import timestamp_ntz_lit
from tierhouse.listings import LOCATION_COLUMNS
from tierhouse.monitoring.queries import approx_run_durations


def test_approx_distinct_ids_are_within_five_percent(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_table(data_dir, "brewery_feed"):
        if row["id"] is not None:
            for batch_ts in (row["batch_ts"], None):
                ids_by_group[
                    row["country"] and row["country"].strip(" "), batch_ts
                ].append(row["id"])
    result = approx_distinct_ids(spark, data_dir).collect()
    assert len(result) == len(ids_by_group)
    for row in result:
        group_ids = ids_by_group[row.country, row.batch_ts]
        assert row.row_count == len(group_ids)
        assert row.approx_ids == pytest.approx(len(set(group_ids)), rel=0.05, abs=2)


def test_heavy_hitters_include_frequent_cities_and_exclude_rare_ones(spark, data_dir):
    locations = (
        [row[name] for name in LOCATION_COLUMNS]
        for row in read_table(data_dir, "brewery_feed")
    )
    exact_counts = Counter(
        tuple(part.strip(" ") for part in location)
        for location in locations
        if None not in location
    )
    approx_counts = {
        row[:3]: row.approx_rows
        for row in approx_heavy_cities(spark, data_dir).collect()
    }
    assert {
        location
        for location, count in exact_counts.items()
        if count >= 0.01 * exact_counts.total()
    } <= set(approx_counts)
    for location, estimate in approx_counts.items():
        assert (
            exact_counts[location]
            >= 0.005 * exact_counts.total()
            >= abs(estimate - exact_counts[location])
        )


def test_sketch_error_bounds_hold_when_input_exceeds_capacity(spark):
    row_count, id_col = 200_000, col("id")
    city_col = when(id_col % 100 == 0, "heavy").when(id_col % 250 == 1, "light")
    feed_df = spark.range(row_count, numPartitions=16).select(
        id_col.cast("string").alias("id"),
        timestamp_ntz_lit(day(0)).alias("batch_ts"),
        lit("Ost").alias("country"),
        lit("Wen").alias("state"),
        city_col.otherwise(id_col.cast("string")).alias("city"),
    )
    [heavy_hitter] = estimates.find_frequent_cities(feed_df).collect()
    assert (heavy_hitter.city, heavy_hitter.approx_rows) == (
        "heavy",
        pytest.approx(row_count / 100, abs=row_count / 400),
    )
    assert (
        estimates.find_frequent_cities(feed_df.filter("city = 'nowhere'")).collect()
        == []
    )
    for row in estimates.estimate_distinct_ids(feed_df).collect():
        assert row.approx_ids == pytest.approx(row_count, rel=0.05)


def test_duration_quantiles_are_within_rank_tolerance(spark, data_dir):
    durations_by_day = defaultdict(list)
    for run in read_table(data_dir, "dag_run"):
        start, end = run["start_date"], run["end_date"]
        if start and end and end >= start:
            durations_by_day[start.date()].append((end - start).total_seconds())
    result = approx_run_durations(spark, data_dir).collect()
    assert {row.day: row.runs for row in result} == {
        d: len(v) for d, v in durations_by_day.items()
    }
    for row in result:
        durations = sorted(durations_by_day[row.day])
        tolerance = 0.005 * row.runs + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[2:]):
            min_rank = bisect_left(durations, estimate) + 1
            max_rank = bisect_right(durations, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row.runs <= max_rank + tolerance
