"""Row-by-row Python reference implementations used to verify the Spark jobs."""

from __future__ import annotations

import math
import re

from tierhouse.listings import (
    ATTRIBUTES,
    COORDINATES,
    FIELDS,
    REQUIRED_COLUMNS,
    SILVER_VALUE_COLUMNS,
    TRIMMED_COLUMNS,
)


def attributes(row: dict) -> tuple:
    return tuple(
        ("0" if name in COORDINATES else "") if row[name] is None else row[name]
        for name in ATTRIBUTES
    )


def clean_record(row: dict) -> dict:
    cleaned = {name: row[name] for name in ("id", *SILVER_VALUE_COLUMNS)}
    for name, text in cleaned.items():
        if text is None:
            continue
        if name in TRIMMED_COLUMNS:
            cleaned[name] = text.strip(" ")
        elif name == "phone":
            cleaned[name] = "+" + "".join(char for char in text if char in "0123456789")
        elif name in COORDINATES:
            is_number = re.fullmatch(
                r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
            )
            cleaned[name] = float(text) if is_number else None
    return cleaned


def is_invalid(row: dict) -> bool:
    return any(row[name] is None for name in REQUIRED_COLUMNS)


def merge(
    bronze: list[dict], records: list[dict], run_time, close_absent=False
) -> tuple[int, int]:
    """Merge feed records into bronze in place (SCD Type 2); return closed and inserted counts."""
    sorted_records = sorted(records, key=lambda record: record["record_no"])
    latest_by_id = {
        record["id"]: record for record in sorted_records if record["id"] is not None
    }
    closed_count = 0
    for index, row in enumerate(bronze):
        record = latest_by_id.get(row["id"])
        is_outdated = attributes(record) != attributes(row) if record else close_absent
        if row["end_timestamp"] is None and is_outdated:
            bronze[index] = {**row, "end_timestamp": run_time}
            closed_count += 1
    open_ids = {row["id"] for row in bronze if row["end_timestamp"] is None}
    inserts = [record for key, record in latest_by_id.items() if key not in open_ids]
    inserts += [record for record in records if record["id"] is None]
    for record in inserts:
        fields = {name: record[name] for name in FIELDS}
        bronze.append({**fields, "start_timestamp": run_time, "end_timestamp": None})
    return closed_count, len(inserts)


def refresh_silver(
    silver: list[dict], bronze: list[dict], run_time
) -> tuple[int, int, set]:
    """Upsert into silver in place; return inserted and updated counts and the conflicting ids."""
    source = [
        (row["start_timestamp"], clean_record(row))
        for row in bronze
        if not row["end_timestamp"]
    ]
    source_by_id = {}
    for start, values in source:
        source_by_id.setdefault(values["id"], []).append((start, values))
    source_by_id.pop(None, None)
    updated_count, conflicting_ids = 0, set()
    for index, row in enumerate(silver):
        updates = [
            values
            for start, values in source_by_id.get(row["id"], [])
            if start > row["update_timestamp"]
        ]
        if any(values != updates[0] for values in updates):
            conflicting_ids.add(row["id"])
        elif updates:
            silver[index] = {**updates[0], "update_timestamp": run_time}
            updated_count += 1
    existing_ids = {row["id"] for row in silver} - {None}
    inserts = [values for _, values in source if values["id"] not in existing_ids]
    silver += [{**values, "update_timestamp": run_time} for values in inserts]
    return len(inserts), updated_count, conflicting_ids


def split_snapshots(feed: list[dict]) -> list[tuple]:
    """Return a (run time, records) pair for each snapshot, oldest first."""
    batch_times = sorted({record["batch_ts"] for record in feed})
    return [
        (batch_ts, [record for record in feed if record["batch_ts"] == batch_ts])
        for batch_ts in batch_times
    ]


def distance_km(point_a: dict, point_b: dict) -> float:
    lat_a = math.radians(point_a["latitude"])
    lat_b = math.radians(point_b["latitude"])
    haversine = (
        math.sin(math.radians(point_b["latitude"] - point_a["latitude"]) / 2) ** 2
        + math.cos(lat_a)
        * math.cos(lat_b)
        * math.sin(math.radians(point_b["longitude"] - point_a["longitude"]) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


def components(edges) -> list[dict]:
    """Return each node with its connected component's smallest node and size, ignoring self-loops."""
    members_by_node = {}
    for src, dst in edges:
        if src != dst and dst not in members_by_node.get(src, ()):
            merged = members_by_node.get(src, {src}) | members_by_node.get(dst, {dst})
            members_by_node.update(dict.fromkeys(merged, merged))
    return [
        {"node": node, "component": min(members), "size": len(members)}
        for node, members in members_by_node.items()
    ]
