"""Tests for API pagination with stubbed HTTP calls. The API and its responses are synthetic."""

import io
import json
import urllib.error
from collections import Counter
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.support import assert_same_rows, day, create_df, request
from tierhouse.errors import IncompleteFetchError, MissingTableError
from tierhouse.listings import RECORD_SCHEMA
from tierhouse.plans.bronze import run_bronze
from tierhouse.plans.lake import landing_table
from tierhouse.plans.landing import fetch_report_table, run_landing
from tierhouse.plans.queries import raw_json_scan
from tierhouse.sources import pages
from tierhouse.sources.api import REQUEST_LOG_SCHEMA, HttpApi, http_get
from tierhouse.sources.archive import ArchivingApi, load_archived_download


class FakeApi:
    """Serves 230 records per country. Selected pages fail a set number of times before succeeding."""

    def __init__(self, failures: dict | None = None) -> None:
        self.failures = Counter(failures)

    def __call__(self, url: str, timeout_seconds: float):
        query = dict(parse_qsl(urlsplit(url).query))
        country = query.get("country", "")
        page = int(query["page"])
        page_size = int(query["per_page"])
        if self.failures[country, page]:
            self.failures[country, page] -= 1
            return [(503, "[]"), (200, '[{"id": "cu'), (None, None)][
                self.failures[country, page]
            ]
        indices = range(230)[(page - 1) * page_size : page * page_size]
        return 200, json.dumps([{"id": f"{country}{i}"} for i in indices])


def make_fake_source(failures=None, **options) -> HttpApi:
    return HttpApi(
        "https://api.example/list",
        get=FakeApi(failures),
        retry_pause_seconds=0,
        **options,
    )


def read_landed_ids(spark, path) -> list[str]:
    landing_df = landing_table(spark, str(path)).read_or_empty()
    return [
        row.id for row in landing_df.orderBy("fetch_id", "page", "position").collect()
    ]


@pytest.mark.parametrize("readers", [1, 3, 8])
def test_every_record_lands_once_and_in_order(spark, tmp_path, readers):
    assert run_landing(
        spark, make_fake_source(readers=readers), str(tmp_path / "new"), day(0)
    )
    assert read_landed_ids(spark, tmp_path / "new") == [str(i) for i in range(230)]


def test_page_is_attempted_up_to_three_times(spark, tmp_path):
    source = make_fake_source(
        {("a", 2): 2, ("b", 3): 3}, slices=[{"country": "a"}, {"country": "b"}]
    )
    run_landing(spark, source, str(tmp_path), day(0))
    report = fetch_report_table(spark, str(tmp_path)).read().collect()
    assert sorted(map(tuple, report)) == [(1, True, 6, 230, 2), (2, False, 3, 0, 3)]
    assert read_landed_ids(spark, tmp_path) == [f"a{i}" for i in range(230)]


def test_landing_retries_after_outage_is_idempotent_and_overwrites_next_day(
    spark, tmp_path
):
    path = str(tmp_path)
    other_source = make_fake_source(slices=[{"country": "z"}])
    assert not run_landing(spark, make_fake_source({("", 1): 3}), path, day(0))
    assert read_landed_ids(spark, path) == []
    assert run_landing(spark, make_fake_source(), path, day(0))
    assert run_landing(spark, other_source, path, day(0))
    assert read_landed_ids(spark, path)[0] == "0"
    run_landing(spark, other_source, path, day(1))
    assert read_landed_ids(spark, path) == [f"z{i}" for i in range(230)]


def test_outage_or_rejected_partial_download_preserves_previous_landing(
    spark, tmp_path
):
    path = str(tmp_path)
    slices = [{"country": "a"}, {"country": "b"}]
    assert run_landing(spark, make_fake_source(), path, day(0))
    assert not run_landing(spark, make_fake_source({("", 1): 3}), path, day(1))
    assert not run_landing(
        spark, make_fake_source({("b", 2): 3}, slices=slices), path, day(1), True
    )
    assert read_landed_ids(spark, path) == [str(i) for i in range(230)]


def test_live_downloads_are_archived_and_replayed_unchanged(spark, tmp_path):
    archive_path = str(tmp_path / "archive")
    slices = [{"country": "a"}, {"country": "b"}]
    sources = [
        make_fake_source({("a", 2): 2, ("b", 3): 3}, slices=slices),
        make_fake_source(),
    ]
    for day_offset, source in enumerate(sources):
        archiving_api = ArchivingApi(source, archive_path, day(day_offset))
        run_landing(spark, archiving_api, f"{tmp_path}/live", day(day_offset))

    replay = load_archived_download(spark, archive_path, day(0))
    assert not run_landing(spark, replay, f"{tmp_path}/again", day(0), needs_all=True)
    assert run_landing(spark, replay, f"{tmp_path}/again", day(0))
    assert read_landed_ids(spark, tmp_path / "again") == [f"a{i}" for i in range(230)]
    scan_df = raw_json_scan(spark, replay.path.rpartition("/")[0])
    assert sorted(
        (row.fetch_id, row.page) for row in scan_df.filter("corrupt").collect()
    ) == [
        (1, 2),
        (2, 3),
    ]
    with pytest.raises(MissingTableError):
        load_archived_download(spark, archive_path, day(2))


def test_absent_listings_are_closed_only_after_complete_download(spark, tmp_path):
    def merge(day_offset: int, countries: str, failures=None, close_absent=True):
        source = make_fake_source(
            failures, slices=[{"country": name} for name in countries]
        )
        paths = (f"{tmp_path}/landing", f"{tmp_path}/bronze")
        return run_bronze(spark, source, *paths, day(day_offset), close_absent).counts

    merge(0, "abc", close_absent=False)
    with pytest.raises(IncompleteFetchError):
        merge(1, "ab", {("b", 1): 3})
    assert merge(1, "ab")["closed"] == 230


def test_pagination_params_are_appended_to_existing_query_string():
    source = HttpApi("https://api.example/list?sort=id", slices=[{"by_city": "A B"}])
    expected = "https://api.example/list?sort=id&by_city=A+B&page=3&per_page=50"
    assert source.page_url(1, 3) == expected


def test_http_get_maps_responses_and_errors_to_status_and_body(monkeypatch):
    def fake_urlopen(url, timeout):
        if url == "refused":
            raise urllib.error.HTTPError(url, 429, "slow down", None, None)
        if url == "silent":
            raise TimeoutError
        response = io.BytesIO('["é"]'.encode())
        response.status = 200
        return response

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    outcomes = [http_get(url, 1) for url in ("fine", "refused", "silent")]
    assert outcomes == [(200, '["é"]'), (429, None), (None, None)]


def test_fetch_terminates_at_first_empty_failed_or_missing_page(spark):
    records = [{"id": "kept"}]
    log = [
        *(request(1, 1, records), request(1, 1, [{"id": "second answer"}], attempt=2)),
        *(request(1, 2, []), request(1, 3, [{"id": "after the end"}])),
        *(request(2, 1, records), request(2, 3, [])),
        request(3, 1, records),
        *(request(4, 1, [], status=503), request(4, 1, [], attempt=4)),
        request(5, 2**31 - 1, []),
        *(request(6, 1, None, status=None), request(6, 1, [], attempt=3)),
    ]
    log = create_df(spark, log, REQUEST_LOG_SCHEMA)
    outcomes_df = pages.compute_page_outcomes(log)
    report_df = pages.build_fetch_report(outcomes_df)
    assert sorted(map(tuple, report_df.collect())) == [
        (1, True, 2, 1, 0),
        (2, False, 2, 0, 0),
        (3, False, 2, 0, 0),
        (4, False, 1, 0, 1),
        (5, False, 1, 0, 0),
        (6, True, 1, 0, 1),
    ]
    records_df = pages.extract_fetched_records(
        log, outcomes_df, report_df, RECORD_SCHEMA
    )
    assert [row.id for row in records_df.collect()] == ["kept"]


def test_schema_drift_distinguishes_strings_from_other_json_types(spark):
    body = """[
        {"id": "1", "x": "true", "x": 1e400},
        {"id": 1, "x": {"n": 1, "n": 2}},
        {"id": null, "x": false, "X": ["a"]},
        {"x": "{"}
    ]"""
    log = create_df(spark, [request(1, 1, body)], REQUEST_LOG_SCHEMA)
    types_by_field = {
        "id": ["string", "number", "null", "absent"],
        "x": ["number", "object", "boolean", "string"],
        "X": ["array"],
    }
    expected = [
        {
            "field": field,
            "json_type": json_type,
            "objects": 1,
            "declared": field == "id",
        }
        for field, json_types in types_by_field.items()
        for json_type in json_types
    ]
    assert_same_rows(pages.profile_schema_drift(log, RECORD_SCHEMA[:1]), expected)
