"""Mix sources using weights that change over the course of training.

Each source has a piecewise linear weight schedule over training progress from 0 to 1. The integral
of the schedule is the source's cumulative token demand. Its documents are shuffled in a seeded
order that repeats every epoch, and each is scheduled when the demand reaches its midpoint.
Inverting the demand curve gives the progress at that point, and the total demand of all sources at
that progress is the document's training position.

Each source is hash-partitioned into many small buckets (lanes), so no task sees a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tierhouse.llm.rows import pack_row, unpack_row
from tierhouse.operators.keyed import lookup_join
from tierhouse.operators.running import sum_before, with_window_aggregates
from tierhouse.runtime import materialize_as_parquet, create_report_df

Source = str | None
Schedule = Sequence[tuple[float, float]]

# Schedules are configuration, so the plan is built on the driver. Exceeding this limit is an error.
MAX_SOURCES = 100_000

_PLAN_SCHEMA = """source string, number int, lanes long, source_size long, target double,
    segments array<struct<
        demand: double, rate: double, slope: double,
        all_demand: double, all_rate: double, all_slope: double>>"""


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source, and when.

    ``schedules`` maps each source to its (progress, weight) points, or is a function that builds
    this mapping from the list of all sources, sorted with nulls last. Sources without a schedule
    are excluded. The mix is ``budget`` times the corpus size and is allocated by mean weight.
    Each source is capped at ``max_epochs`` epochs; its excess is redistributed among the others.
    ``lane_size`` is the amount of a source that one task sorts.
    """

    schedules: (
        Mapping[Source, Schedule] | Callable[[list[Source]], Mapping[Source, Schedule]]
    )
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    lane_size: int = 1 << 16


def with_training_positions(
    docs_df: DataFrame,
    curriculum: Curriculum,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``positions`` in the training stream, in units of ``size``.

    Also adds ``size`` and the ``source_size`` and ``target`` of the row's source, replacing columns
    of the same name. Documents are never truncated, so a source can miss its target by at most
    half a document. A null source is treated as a regular source. A null size counts as 0, and
    such rows are never sampled. Rows with null or duplicate ids are sampled individually; only
    rows with the same id, source and size may swap positions between runs.
    """
    size = greatest(size.cast("long"), lit(0))
    sized_df = docs_df.select(
        pack_row(),
        col(source_column).cast("string").alias("source"),
        size.alias("size"),
    ).withColumn("lot", xxhash64(lit(curriculum.seed), col("row")[id_column], "size"))
    metadata_df = materialize_as_parquet(sized_df.drop("row"))
    plan_df = _build_sampling_plan(metadata_df, curriculum)

    def assign_lanes(df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            df, broadcast(plan_df.select("source", "number", "lanes")), ["source"]
        )
        return joined_df.withColumn("lane", pmod("lot", "lanes")).drop(
            "source", "lanes"
        )

    lane_sizes_df = (
        assign_lanes(metadata_df)
        .groupBy("number", "lane")
        .agg(F.sum("size").alias("held"))
    )
    lane_offsets_df = with_window_aggregates(
        lane_sizes_df, ["number"], ["lane"], lane_start=sum_before(col("held"))
    )
    lane_window = Window.partitionBy("number", "lane").orderBy("lot")
    cumulative_size = F.sum("size").over(
        lane_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoints_df = (
        assign_lanes(sized_df)
        .join(lane_offsets_df, ["number", "lane"])
        .withColumn("middle", col("lane_start") + cumulative_size - col("size") / 2)
        .join(broadcast(plan_df.drop("source", "lanes")), "number")
    )
    epochs = sequence(lit(0), lit(curriculum.max_epochs - 1))
    demands = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_demands = F.filter(
        demands, lambda demand: (demand < col("target")) & (col("size") > 0)
    )
    output_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_row(
        midpoints_df,
        {
            **output_columns,
            "positions": transform(sampled_demands, _demand_to_position),
        },
    )


def mix_sources(
    docs_df: DataFrame,
    curriculum: Curriculum,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return rows in training order with their ``position``, once for each time they are sampled.

    The result is range-partitioned and sorted, so output files are numbered in training order. All
    other columns pass through. See ``with_training_positions`` for null and duplicate handling.
    """
    packed_df = docs_df.select(
        pack_row(),
        col(id_column).alias("doc_id"),
        col(source_column).alias("source"),
        size.alias("size"),
    )
    positions_df = with_training_positions(packed_df, curriculum, col("size"))
    samples_df = positions_df.select("row", explode("positions").alias("position"))
    sorted_df = samples_df.orderBy("position", col("row")[source_column])
    return unpack_row(sorted_df, {"position": col("position")})


def allocate_capped_shares(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        remaining = total - shares[~is_active].sum()
        shares[is_active] = remaining * weights[is_active] / weights[is_active].sum()
        if not (exceeds_cap := shares > caps).any():
            break
        shares[exceeds_cap], is_active[exceeds_cap] = caps[exceeds_cap], False
    return shares


def _build_sampling_plan(metadata_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return one row per source with its target size and piecewise quadratic demand curve."""
    if curriculum.budget < 0 or min(curriculum.max_epochs, curriculum.lane_size) < 1:
        raise ValueError(
            "A curriculum needs a budget, at least one epoch and a lane size"
        )
    size_by_source = dict(
        metadata_df.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    )
    if len(size_by_source) > MAX_SOURCES:
        raise ValueError(
            f"Cannot schedule more than {MAX_SOURCES} sources; group them first"
        )
    sources = sorted(size_by_source, key=lambda source: (source is None, source))
    schedules = curriculum.schedules
    schedules = schedules(sources) if callable(schedules) else schedules
    segment_lengths, weights = _align_schedules(
        [schedules.get(source) or [(0, 0)] for source in sources]
    )

    source_sizes = np.array([size_by_source[source] for source in sources], float)
    areas = (weights[:, :-1] + weights[:, 1:]) / 2 * segment_lengths
    mean_weights = areas.sum(axis=1)
    caps = curriculum.max_epochs * source_sizes
    targets = allocate_capped_shares(
        curriculum.budget * source_sizes.sum(), mean_weights, caps
    )
    scales = targets / np.where(mean_weights > 0, mean_weights, 1)
    # Coefficients per source and segment: starting demand, starting rate and the rate's slope.
    start_demands = np.insert(areas.cumsum(axis=1)[:, :-1], 0, 0, axis=1)
    curves = np.stack(
        [start_demands, weights[:, :-1], np.diff(weights) / segment_lengths], axis=2
    )
    curves *= scales[:, None, None]
    total_curve = curves.sum(axis=0)
    rows = [
        {
            "source": source,
            "number": source_index,
            "lanes": max(math.ceil(size_by_source[source] / curriculum.lane_size), 1),
            "source_size": size_by_source[source],
            "target": targets[source_index],
            "segments": list(
                map(tuple, np.hstack([curves[source_index], total_curve]))
            ),
        }
        for source_index, source in enumerate(sources)
    ]
    return create_report_df(
        metadata_df.sparkSession, rows, StructType.fromDDL(_PLAN_SCHEMA)
    )


def _align_schedules(schedules: list[Schedule]) -> tuple[np.ndarray, np.ndarray]:
    """Interpolate schedules onto shared knots; return the segment lengths and knot weights."""
    for schedule in schedules:
        if not all(
            0 <= progress <= 1 and 0 <= weight < math.inf
            for progress, weight in schedule
        ):
            raise ValueError(
                f"Progress must lie from 0 to 1 and weights be 0 or more: {schedule}"
            )
    knots = sorted(
        {0.0, 1.0, *(progress for schedule in schedules for progress, _ in schedule)}
    )
    weights = [np.interp(knots, *zip(*sorted(schedule))) for schedule in schedules]
    return np.diff(knots), np.reshape(weights, (len(schedules), len(knots)))


def _demand_to_position(demand: Column) -> Column:
    """Return the cumulative demand of all sources when the row's source reaches ``demand``."""
    started_segments = F.filter("segments", lambda segment: segment["demand"] < demand)
    segment = element_at(started_segments, -1)
    remaining = demand - segment["demand"]
    rate = segment["rate"]
    # This form of the quadratic formula stays exact when the slope is zero.
    end_rate = sqrt(greatest(rate * rate + 2 * segment["slope"] * remaining, lit(0.0)))
    elapsed = zeroifnull(try_divide(2 * remaining, rate + end_rate))
    mean_rate = segment["all_rate"] + segment["all_slope"] * elapsed / 2
    return segment["all_demand"] + mean_rate * elapsed
