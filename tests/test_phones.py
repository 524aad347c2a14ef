"""Tests for E.164 phone number normalization. All phone numbers are fictitious."""

import re

import pytest

from tests.support import create_df, make_listing, read_table, collect_rows
from tierhouse.analytics.fields import normalize_phones_to_e164, infer_calling_codes
from tierhouse.analytics.queries import phone_full_e164
from tierhouse.listings import RECORD_SCHEMA


def test_normalizes_phone_formats(spark):
    expected = {
        ("Ost", "+830 555 0100 200"): ("+8305550100200", None, "international"),
        ("Ost", "00830 (0) 555 0100 200"): ("+8305550100200", None, "international"),
        ("Ost", "+831 555 0100 200"): ("+8315550100200", None, "international"),
        ("Ost", "0555 0100200"): ("+8305550100200", None, "national"),
        (" OST\t", "(５５５) 0100-200 ext. 12"): ("+8305550100200", "12", "national"),
        ("Ost", "555.0100.200 x7"): ("+8305550100200", "7", "national"),
        ("Ost", "5971"): (None, None, "too_short"),
        ("Ost", "555 0100 200 555 0100"): (None, None, "too_long"),
        ("Ost", "000-000-0000"): (None, None, "no_number"),
        ("Ost", "n/a"): (None, None, "no_number"),
        ("Ost", None): (None, None, "missing"),
        ("Elsewhere", "555 0100 200"): (None, None, "unknown_country"),
        (None, "555 0100 200"): (None, None, "unknown_country"),
        (None, "+830 555 0100 201"): ("+8305550100201", None, "international"),
    }
    rows = [
        make_listing(str(case), country=case[0], phone=case[1]) for case in expected
    ]
    result = normalize_phones_to_e164(create_df(spark, rows, RECORD_SCHEMA)).collect()
    actual = {row.id: (row.e164, row.extension, row.status) for row in result}
    assert actual == {str(case): outcome for case, outcome in expected.items()}


def test_calling_code_requires_majority_or_explicit_mapping(spark):
    phones = ["+830 555 0100 200", "+831 555 0100 200", "555 0100 200"]
    df = create_df(
        spark, [make_listing(phone, phone=phone) for phone in phones], RECORD_SCHEMA
    )
    assert infer_calling_codes(df).count() == 0
    codes_df = create_df(
        spark,
        [{"country": "Ost", "calling_code": "89"}],
        "country string, calling_code string",
    )
    national_rows = (
        normalize_phones_to_e164(df, codes_df).filter("status = 'national'").collect()
    )
    assert [row.e164 for row in national_rows] == ["+895550100200"]


DIALLING_PLANS = [
    {"country": "US", "calling_code": "1", "trunk_prefix": "1", "exit_prefix": "011"},
    {"country": "UK", "calling_code": "44", "trunk_prefix": "0", "national_length": 10},
    {"country": "Italy", "calling_code": "39", "trunk_prefix": ""},
]
DIALLING_PLAN_COLUMNS = "trunk_prefix string, exit_prefix string, national_length int"
PREFIXED_PHONE_CASES = {
    ("US", "1-303-555-0100"): "+13035550100",
    ("US", "011 44 20 7946 0958"): "+442079460958",
    ("UK", "+44 020 7946 0958"): "+442079460958",
    ("UK", "442079460958"): "+442079460958",
    ("UK", "020 7946 0958"): "+442079460958",
    ("Italy", "06 6988 4857"): "+390669884857",
    ("Italy", "+39 06 6988 4857"): "+390669884857",
}


@pytest.mark.parametrize(
    "known", ["whole plans", "calling codes", "other phones", "nothing"]
)
def test_trunk_and_exit_prefixes_are_resolved_or_flagged_ambiguous(spark, known):
    rows = [
        make_listing(str(case), country=case[0], phone=case[1])
        for case in PREFIXED_PHONE_CASES
    ]
    plans_df = create_df(
        spark,
        DIALLING_PLANS,
        f"country string, calling_code string, {DIALLING_PLAN_COLUMNS}",
    )
    lookups = {
        "whole plans": plans_df,
        "calling codes": plans_df.select("country", "calling_code"),
    }
    if known == "other phones":
        reference_phones = {
            "US": "+1 303 555 0199",
            "UK": "+44 20 7946 0000",
            "Italy": "+39 02 1234 5678",
        }
        rows += 3 * [
            make_listing(None, country=country, phone=phone)
            for country, phone in reference_phones.items()
        ]
    result = normalize_phones_to_e164(
        create_df(spark, rows, RECORD_SCHEMA), lookups.get(known)
    ).collect()

    outcomes = {row.id: row.e164 or row.status for row in result}
    allowed_statuses = (
        [] if known == "whole plans" else ["ambiguous", "unknown_country"]
    )
    for case, expected_e164 in PREFIXED_PHONE_CASES.items():
        assert outcomes[str(case)] in [expected_e164, *allowed_statuses]
    if known == "other phones":
        assert list(outcomes.values()).count("ambiguous") == 1


def test_directory_phone_conversion_rate_exceeds_95_percent(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    result = collect_rows(phone_full_e164(spark, input_dir))
    assert len(result) == sum(
        not row["end_timestamp"] for row in read_table(input_dir, "brewery_bronze")
    )
    numbers = [
        row["e164"] for row in result if row["status"] not in ("missing", "no_number")
    ]
    converted = [number for number in numbers if number]
    assert len(converted) > 0.95 * len(numbers)
    assert all(re.fullmatch(r"\+[1-9][0-9]{7,14}", number) for number in converted)
