"""Check connected components, proximity searches and the similarity join against brute force."""

import itertools
import random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, settings
from tierhouse.operators.components import connected_components
from tierhouse.operators.proximity import (
    find_edges_within_radius,
    find_nearest_neighbour,
)
from tierhouse.operators.similarity import find_similar_pairs
from tierhouse.runtime import EDGES_PER_TASK

POINT_SCHEMA = "id string, latitude double, longitude double"


def generate_random_points(
    rng, count, latitude, longitude, spread, key=None
) -> list[dict]:
    """Generate points around a location, wrapping longitude at 180 and capping latitude at 90."""
    return [
        {
            "id": key or f"{rng.getrandbits(40):010x}",
            "latitude": min(90.0, latitude + rng.uniform(-spread, spread)),
            "longitude": (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180,
        }
        for _ in range(count)
    ]


@pytest.fixture
def points() -> list[dict]:
    rng = random.Random(4)
    rows = [
        *generate_random_points(rng, 150, 48, 11, 0.00001),
        *generate_random_points(rng, 200, 48, 11, 0.02),
        *generate_random_points(rng, 100, 48, 11, 2),
        *generate_random_points(rng, 100, -17, 180, 0.01),
        *generate_random_points(rng, 100, 48.1, 11.1, 0.001, key="many places"),
        *generate_random_points(rng, 20, -60, 30, 0.01, key="alone"),
        *generate_random_points(rng, 30, 5, 5, 0),
    ]
    for longitude in range(-180, 180, 25):
        rows += generate_random_points(rng, 1, 89.998, longitude, 0.0015)
    return [*rows, {**rows[0], "id": "many places"}]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("batch_size", "edges_per_task"), [("1", "100"), ("10000", "1000000")]
)
def test_connected_components_on_chain_star_and_random_graphs(
    spark, batch_size, edges_per_task
):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(range(-600, 300)),
        *((999, leaf) for leaf in range(500, 700)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
        (2000, 2000),
    ]
    edges_df = create_df(
        spark, [{"a": a, "b": b} for a, b in [*edges, (5, None)]], "a long, b long"
    )
    arrow_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
    with settings(spark, {**arrow_conf, EDGES_PER_TASK.setting: edges_per_task}):
        assert_same_rows(connected_components(edges_df), brute_force.components(edges))


@pytest.mark.parametrize(
    ("split", "crowded_above"), [(False, 512), (True, 16), (False, 0)]
)
def test_nearest_neighbours_match_brute_force(
    spark, points, request, split, crowded_above
):
    if split:
        request.getfixturevalue("as_if_large")
    expected = []
    for point in points:
        candidates = (other for other in points if other["id"] != point["id"])
        closest = min(
            (brute_force.distance_km(point, other), other["id"]) for other in candidates
        )
        distance, nearest_id = closest if closest[0] <= 25 else (None, None)
        expected.append({**point, "nearest": nearest_id, "distance_km": distance})
    actual_df = find_nearest_neighbour(
        create_df(spark, points, POINT_SCHEMA), "id", 25, crowded_above
    )
    assert_same_rows(actual_df, expected)


def assert_components_match_brute_force(spark, points, radius_km) -> int:
    edges = (
        find_edges_within_radius(
            create_df(spark, points, POINT_SCHEMA), "id", radius_km
        )
        .distinct()
        .collect()
    )
    pairs_within_radius = (
        (left["id"], right["id"])
        for left, right in itertools.combinations(points, 2)
        if brute_force.distance_km(left, right) <= radius_km
    )
    expected = brute_force.components(pairs_within_radius)
    assert_same_rows(brute_force.components(edges), expected)
    assert len(edges) < 5 * len(points)
    return len({row["component"] for row in expected})


@pytest.mark.parametrize("radius_km", [0.2, 30])
def test_radius_edges_are_sparse_and_preserve_components(spark, points, radius_km):
    assert_components_match_brute_force(spark, points, radius_km)


@pytest.mark.parametrize(("gap_degrees", "districts"), [(0.00127, 1), (0.001275, 2)])
def test_dense_clusters_are_connected_only_within_radius(spark, gap_degrees, districts):
    # Two diagonal lines about 200 m apart: their bounding boxes are much closer than their points.
    rng = random.Random(6)
    points = [
        {
            "id": f"{rng.random()}",
            "latitude": 0.3 + position + offset,
            "longitude": 40 + position - offset,
        }
        for offset in (0, gap_degrees)
        for position in (rng.uniform(0, 0.0006) for _ in range(400))
    ]
    assert assert_components_match_brute_force(spark, points, 0.2) == districts


@pytest.mark.parametrize("crowded_above", [256, 3])
def test_similarity_join_finds_all_pairs_within_two_edits(spark, crowded_above):
    rng = random.Random(7)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", *"ab é🍺"])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        return text

    base_names = [
        "",
        "ab",
        "abab",
        "mill ale",
        "the old mill brewing company",
        "🍺é" * 9,
        "long name " * 6,
    ]
    grouped_names = {
        (group, apply_random_edits(name))
        for name in base_names
        for group in (1, 2)
        for _ in range(18)
    }
    grouped_names |= {
        (1, f"chain branch {number:03d} taproom") for number in range(0, 1000, 23)
    }
    names_df = create_df(
        spark,
        [{"city": group, "name": name} for group, name in grouped_names],
        "city int, name string",
    )

    expected = [
        (left_group, left, right, distance)
        for (left_group, left), (right_group, right) in itertools.combinations(
            sorted(grouped_names), 2
        )
        if left_group == right_group
        and abs(len(left) - len(right)) <= 2
        and (distance := brute_force.edit_distance(left, right)) <= 2
    ]
    matches = find_similar_pairs(names_df, ["city"], "name", crowded_above).collect()
    assert sorted(
        (row.city, *sorted(row[1:3]), row.edits) for row in matches
    ) == sorted(expected)


def test_similarity_join_handles_long_common_prefix_and_suffix(spark):
    rng = random.Random(8)
    affix = "the old mill brewing company " * 60
    codes = {"".join(rng.choices("abcd", k=rng.choice([6, 7]))) for _ in range(300)}
    code_by_name = {f"{affix}{code}{affix}": code for code in codes}
    original = min(code_by_name)
    misspelt = f"X{original[:-1]}"
    names_df = create_df(
        spark,
        [{"name": name} for name in (*code_by_name, misspelt)],
        "city int, name string",
    )

    expected = [
        (left, right, distance)
        for left, right in itertools.combinations(sorted(codes), 2)
        if (distance := brute_force.edit_distance(left, right)) <= 2
    ]
    matches = find_similar_pairs(names_df, ["city"], "name", crowded_above=16).collect()
    pairs = [
        (*sorted(code_by_name.get(name, "") for name in row[1:3]), row.edits)
        for row in matches
    ]
    assert sorted(pairs) == [("", code_by_name[original], 2), *expected]
