"""Check reports against hand-computed results on small tables with ties, nulls and duplicates."""

import pytest

from tests.support import day, make_feed_record, request, version, write_parquet
from tierhouse.catalog import discover_queries
from tierhouse.monitoring import panels
from tierhouse.sources import inputs

HOUR = 1 / 24


def run(
    run_id: int,
    dag_id: str,
    start_day: float | None,
    state: str | None,
    hours: float | None = None,
):
    start = None if start_day is None else day(start_day)
    end = None if hours is None else day(start_day + hours * HOUR)
    timestamps = {"execution_date": start, "start_date": start, "end_date": end}
    return {"id": run_id, "dag_id": dag_id, "state": state, **timestamps}


def make_silver_row(key: str, city: str | None, update_day: float) -> dict:
    return {**version(key, 0, city=city), "update_timestamp": day(update_day)}


TABLES = {
    "FEED": [
        make_feed_record(1, 0, "a"),
        make_feed_record(2, 0, "a", city="Oru", latitude=""),
        *2 * [make_feed_record(3, 0, "b", latitude="0")],
        make_feed_record(4, 0, "a ", city=" Elby"),
        make_feed_record(5, 0, None, city=None),
        make_feed_record(
            6, 1, "a", city="Oru", latitude="", street="", landed_at=day(2)
        ),
        make_feed_record(7, 3, "a", city="  "),
        make_feed_record(8, 3, "b", landed_at=day(3.5)),
    ],
    "BRONZE": [
        version("a", -9, -5, city="Oru"),
        version("a", -5),
        *2 * [version("b", -5)],
        version("c", -4),
        version("c", -3, city=None),
    ],
    "SILVER": [
        make_silver_row("a", "Oru", -8),
        make_silver_row("b", "Elby", -6),
        make_silver_row("c", "Elby", -6),
    ],
    "RUNS": [
        run(1, "x", -1, "success", hours=2),
        run(2, "x", 6, "failed", hours=-1),
        run(3, "x", 6, "failed"),
        run(4, "x", 6, "running"),
        run(5, "y", 6, "success", hours=48),
        run(6, "y", 7, None),
        run(7, "y", 5.5, "queued"),
        run(8, "z", None, "failed"),
        run(9, "x", -2, "FAILED"),
    ],
    "CATALOG": [
        {"dag_id": "y", "is_active": False, "owners": "red, blue,red"},
        {"dag_id": "x", "is_active": True, "owners": "red"},
        {"dag_id": "Z", "is_active": True, "owners": ""},
    ],
    "API_PAGES": [
        request(1, 1, [], status=429),
        request(1, 2, None, status=None),
        request(1, 3, "{}"),
        request(1, 4, [], status=500),
        request(1, 1, [], attempt=2),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in TABLES.items():
        table = getattr(inputs, name)
        write_parquet(table.path(path), rows, table.schema)
    return path


def test_feed_column_profile_for_city(spark, folder):
    profile_df = discover_queries()["feed_column_profile"](spark, folder).filter(
        "field = 'city'"
    )
    assert sorted(map(tuple, profile_df.drop("field").collect())) == [
        (day(0), 6, 1, 0, 1, 3, 5),
        (day(1), 1, 0, 0, 0, 1, 3),
        (day(3), 2, 0, 1, 0, 2, 4),
    ]


def test_panel_limits_keep_latest_dates_and_first_dag_ids(spark, folder):
    assert panels.failures_by_date(inputs.RUNS.read(spark, folder), 1).collect() == [
        (day(6), 2)
    ]
    page = panels.catalog_page(inputs.CATALOG.read(spark, folder), 2).collect()
    assert [row.dag_id for row in page] == ["Z", "x"]
