import math
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, substring_index
from pyspark.sql.types import StructType

from tests.support import create_df, make_listing, collect_rows, settings
from tierhouse.functions import documents, geo, phones, text, times
from tierhouse.functions.rows import digest
from tierhouse.listings import RECORD_SCHEMA, clean_records


def apply(spark, column_func, values, data_type="string") -> dict:
    df = create_df(spark, [{"value": value} for value in values], f"value {data_type}")
    results = collect_rows(df.select("value", column_func("value").alias("result")))
    return {row["value"]: row["result"] for row in results}


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    valid_cases = {
        "1.50": 1.5,
        "-.5": -0.5,
        "+7.": 7.0,
        "1E+2": 100.0,
        " \t12\r\n": 12.0,
        "007": 7.0,
    }
    invalid_inputs = [
        "",
        " ",
        ".",
        "1,5",
        "n/a",
        "NaN",
        "Infinity",
        "1.5d",
        "0x1p3",
        "1e",
        "１２",
        "1 ",
        None,
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert apply(spark, text.parse_decimal, expected) == expected


def test_normalize_phone_keeps_only_ascii_digits(spark):
    expected = {
        "(303) 555-01": "+30355501",
        "": "+",
        "n/a": "+",
        "５５ 07": "+07",
        None: None,
    }
    assert apply(spark, phones.normalize_phone, expected) == expected


def test_clean_records_trims_only_spaces_and_preserves_id(spark):
    raw_record = make_listing(
        " a ", name=" \tMill  ", city="  ", postal_code=" 01 ", street="gone"
    )
    [row] = collect_rows(clean_records(create_df(spark, [raw_record], RECORD_SCHEMA)))
    assert (row["id"], row["name"], row["city"]) == (" a ", "\tMill ", "")
    assert row["postal_code"] == " 01 "
    assert "street" not in row


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        (None, "ab"),
        ("ab", None),
        ("null", "ab"),
        ('a","b', ""),
    ]
    df = create_df(spark, [{"a": a, "b": b} for a, b in pairs], "a string, b string")
    assert df.select(digest(["a", "b"])).distinct().count() == len(pairs)


def test_fold_spelling_normalizes_to_lowercase_alphanumerics(spark):
    expected = {
        "São-Paulo 2": "saopaulo2",
        "SÃO PAULO2": "saopaulo2",
        "Øre": "øre",
        "Йорк": "иорк",
        "🍺 !": "",
        None: None,
    }
    assert apply(spark, text.fold_spelling, expected) == expected


def test_strips_common_prefix_and_suffix(spark):
    expected = {
        "mill|mall": ["i", "a"],
        "aa|aaa": ["", "a"],
        "🍺é🍻|🍺🍻": ["é", ""],
        "ab|ba": ["ab", "ba"],
    }

    def strip_pair_affixes(pair):
        return text.strip_common_affixes(
            *(substring_index(pair, "|", side) for side in (1, -1))
        )

    assert apply(spark, strip_pair_affixes, expected) == expected


def test_time_functions_ignore_session_time_zone(spark):
    # This local time does not exist in New York: the clocks jump from 02:00 to 03:00.
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 250)
    df = create_df(
        spark,
        [{"a": datetime(2025, 3, 9), "b": dst_gap_ts}],
        "a timestamp_ntz, b timestamp_ntz",
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = df.select(
            times.hour_start("b"),
            times.seconds_between("a", "b").cast("double"),
            times.last_day_before(F.col("a")),
            times.timestamp_ntz_lit(dst_gap_ts) == F.col("b"),
        ).first()
    assert tuple(result) == (
        datetime(2025, 3, 9, 2),
        9000.00025,
        date(2025, 3, 8),
        True,
    )


@pytest.mark.parametrize(
    ("one", "other", "degrees"),
    [
        ((0, 179.5), (0, -179.5), 1),
        ((89, 0), (89, 180), 2),
        ((10, 20), (-10, -160), 180),
    ],
)
def test_distance_across_antimeridian_and_pole(spark, one, other, degrees):
    endpoints = [
        struct(lit(lat).alias("latitude"), lit(lon).alias("longitude"))
        for lat, lon in (one, other)
    ]
    [distance] = spark.range(1).select(geo.distance_km(*endpoints)).first()
    assert distance == pytest.approx(math.radians(degrees) * geo.EARTH_RADIUS_KM)


# These response bodies are intentionally malformed.
CORRUPT_BODIES = [
    None,
    "",
    "null",
    "<html></html>",
    '{"a": "lone object"}',
    '[{"a": "cut',
    '[{"a": 1}',
    '[{"a": 1},]',
    '[{"a": 1}] trailing',
    '[{"a": 1}][{"a": 2}]',
    '[{"a": 1}], []',
    '[{"a": 1}], "total": 1}',
    '[{"a": 1}]]',
    '[{"a": 1}, null]',
    '[{"a": 1}, 2]',
    '[{"a": 1}, ""]',
    '[[{"a": 1}]]',
    "[{'a': 1}]",
    "[{1: 2}]",
    '[{"a": 01}]',
    '[{"a": 1.}]',
    '[{"a": NaN}]',
    '[{"a": "bad \\q escape"}]',
    '[{"other": "raw\ttab"}]',
]


@pytest.mark.parametrize(
    "function",
    [
        lambda body: documents.parse_records(body, StructType.fromDDL("a string")),
        documents.count_records,
        documents.object_shapes,
    ],
)
def test_corrupt_body_returns_null(spark, function):
    assert apply(spark, function, CORRUPT_BODIES) == dict.fromkeys(CORRUPT_BODIES)


def test_parse_records_preserves_original_value_text(spark):
    long_text = 'x\\": 1, ' * 20_000
    expected = {
        " [\n]\n": [],
        '[{"a": 1.50}, {"a":-0.0}, {"a" :\n1E+400}]': ["1.50", "-0.0", "1E+400"],
        '[{"a": "\\u00e9 \\": 1.0 \\\\"}, {"b": {"a": [1]}, "a": 20}]': [
            'é ": 1.0 \\',
            "20",
        ],
        '[{}, {"A": "x"}, {"a": null}, {"a": "first", "a": "last"}]': [
            None,
            None,
            None,
            "last",
        ],
        '[{"a": ":1.0"}, {"a": "x\\":1.0"}, {"\\u0061": 1.0e0}]': [
            ":1.0",
            'x":1.0',
            "1.0e0",
        ],
        f'[{{"b": "{long_text}", "a": 1.10}}]': ["1.10"],
    }
    schema = StructType.fromDDL("a string")
    parsed = apply(
        spark, lambda body: documents.parse_records(body, schema)["a"], expected
    )
    assert parsed == expected
    expected_counts = {body: len(values) for body, values in expected.items()}
    assert apply(spark, documents.count_records, expected) == expected_counts


def test_malformed_body_cannot_escape_json_wrapper(spark):
    # These response bodies are intentionally malformed.
    bodies = [
        '[{"id":"a"}]],"x":[[1]',
        '[{"id":"a"}]],"closed":true} junk',
        '[{"id":"a"}],[{}]',
        '[{"id":"a"}],[{}]]}',
        '[{"id":"a", 1: 2}]',
        '[{"id": 01}]',
    ]
    for parser in (
        documents.count_records,
        partial(documents.parse_records, schema=RECORD_SCHEMA),
    ):
        assert apply(spark, parser, bodies) == dict.fromkeys(bodies)


def test_parse_records_preserves_nested_number_formatting(spark):
    body = (
        r'[{"id": "7, \"x\": 1.0]", "name": {"k": 1.50, "": [-0.0, 1E3]}, "city": 2.0}]'
    )
    [record] = apply(
        spark, lambda col: documents.parse_records(col, RECORD_SCHEMA), [body]
    )[body]
    assert (record["id"], record["city"]) == ('7, "x": 1.0]', "2.0")
    assert record["name"] == '{"k":1.50,"":[-0.0,1E3]}'


def test_extract_undeclared_fields_preserves_value_text(spark):
    body = r"""[{"id": 1, "ID": "\u00e9", "n": 1, "n": 1.50, "gone": 1, "gone": null},
                {"a b": [ {"c d" : "\u00e9 " } , true ], "": ""}, {}]"""
    extracted = apply(
        spark,
        lambda col: documents.extract_undeclared_fields(col, RECORD_SCHEMA),
        [body],
    )
    assert list(map(dict, extracted[body])) == [
        {"ID": "é", "n": "1.50"},
        {"a b": r'[{"c d":"\u00e9 "},true]', "": ""},
        {},
    ]
