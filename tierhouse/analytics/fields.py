"""Field-level data quality audits and phone number normalization for raw listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    max_by,
    nullif,
    nvl2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tierhouse.functions import phones
from tierhouse.functions.geo import LATITUDE, LONGITUDE, coordinates_in_range, is_origin
from tierhouse.functions.text import strip_whitespace
from tierhouse.listings import COORDINATES, KEY, cleaned
from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import create_report_df

_DIALLING_PLAN_SCHEMA = """
    country string, calling_code string, national_length int,
    trunk_prefix string, exit_prefix string
"""
# Below this count, zeros after the calling code are more likely typos than a national convention.
_MIN_KEPT_ZEROS = 3


def audit_phones(listings: DataFrame) -> DataFrame:
    """Count normalized phones per country as plausible international numbers or by failure reason."""
    phone_digits = listings.select(
        *cleaned("country"), phones.extract_phone_digits("phone").alias("digits")
    )
    return _compute_shares_by_country(
        phone_digits, phones.classify_phone_digits(col("digits"))
    )


def coordinate_audit(listings: DataFrame) -> DataFrame:
    """Count valid, unparsable, missing, out-of-range and (0, 0) coordinates per country."""
    parsed = listings.select(
        *cleaned("country", *COORDINATES), struct(*COORDINATES).alias("text")
    )
    parse_failures = [isnull(name) & isnotnull(f"text.{name}") for name in COORDINATES]
    validation_status = (
        when(greatest(*parse_failures), "unparsable")
        .when(isnull(LATITUDE) | isnull(LONGITUDE), "missing")
        .when(~coordinates_in_range(), "out_of_range")
        .when(is_origin(), "zero")
        .otherwise("valid")
    )
    return _compute_shares_by_country(parsed, validation_status)


def infer_calling_codes(listings: DataFrame) -> DataFrame:
    """Infer each country's dialling plan by majority vote over its international-format phones.

    Phones with the majority ``calling_code`` determine ``national_length`` and ``trunk_prefix``,
    which is '' if they retain a leading zero after the code. Both are null if undetermined.
    """
    dialled = phones.extract_dialled_number("phone")
    calling_code = phones.extract_calling_code(dialled)
    national_number = phones.strip_prefix(
        phones.strip_exit_prefix(dialled), calling_code
    )
    format_counts = listings.groupBy(
        _normalize_country().alias("country"),
        calling_code.alias("calling_code"),
        length(national_number).alias("length"),
    ).agg(
        count("*").alias("votes"),
        count_if(national_number.startswith("0")).alias("zeros"),
    )

    def majority_vote(value: Column | str) -> Column:
        return when(2 * F.max("votes") > F.sum("votes"), max_by(value, "votes"))

    keeps_leading_zero = (2 * F.sum("zeros") > F.sum("votes")) & (
        F.sum("zeros") >= _MIN_KEPT_ZEROS
    )
    candidate_plans = (
        format_counts.dropna()
        .groupBy("country", "calling_code")
        .agg(
            majority_vote("length").alias("national_length"),
            when(keeps_leading_zero, "").alias("trunk_prefix"),
            F.sum("votes").alias("votes"),
        )
    )
    majority_plan = majority_vote(
        struct("calling_code", "national_length", "trunk_prefix")
    ).alias("plan")
    return (
        candidate_plans.groupBy("country")
        .agg(majority_plan)
        .dropna()
        .select("country", "plan.*")
    )


def normalize_phones_to_e164(
    listings: DataFrame, calling_codes: DataFrame | None = None
) -> DataFrame:
    """Normalize each listing's phone to E.164, with the extension in a separate column.

    ``calling_codes`` has one row per ``country`` with its ``calling_code``, and optionally its
    ``national_length``, ``trunk_prefix`` ('' for none) and ``exit_prefix``. By default it is
    inferred from the listings. ``status`` is ``international`` or ``national`` for a converted
    phone; otherwise it gives the reason ``e164`` is null. It is ``ambiguous`` if the country's
    dialling plan cannot determine whether the leading digits are a prefix or part of the number.
    """
    if calling_codes is None:
        calling_codes = infer_calling_codes(listings)
    empty_plans = create_report_df(
        listings.sparkSession, [], StructType.fromDDL(_DIALLING_PLAN_SCHEMA)
    )
    plans = empty_plans.unionByName(calling_codes, allowMissingColumns=True).select(
        *empty_plans.columns
    )
    plans = (
        plans.withColumn("_country", _normalize_country())
        .drop("country")
        .dropna(subset="_country")
    )

    dialled = col("dialled")
    phone_rows = listings.select(
        KEY, "country", "phone", phones.extract_dialled_number("phone").alias("dialled")
    )
    international_digits = coalesce(
        phones.strip_prefix(
            phones.extract_phone_digits(dialled), nullif("exit_prefix", lit(""))
        ),
        when(phones.is_international(dialled), phones.strip_exit_prefix(dialled)),
    )
    parsed = (
        lookup_join(
            phone_rows.withColumn("_country", _normalize_country()), plans, ["_country"]
        )
        .withColumns(
            {
                "abroad": international_digits,
                "digits": phones.extract_phone_digits(dialled),
            }
        )
        .withColumn(
            "number",
            nvl2(
                "abroad",
                _normalize_international_number(),
                _normalize_national_number(),
            ),
        )
    )
    validation_status = phones.classify_phone_digits(col("number"))
    status = (
        when(isnull("phone"), "missing")
        .when(~col("digits").rlike("[1-9]"), "no_number")
        .when(isnull("abroad") & isnull("calling_code"), "unknown_country")
        .when(isnull("number"), "ambiguous")
        .when(validation_status != "plausible", validation_status)
        .when(isnull("abroad"), "national")
        .otherwise("international")
    )
    is_converted = col("status").isin("international", "national")
    return parsed.withColumn("status", status).select(
        KEY,
        *cleaned("country"),
        "phone",
        when(is_converted, concat(lit("+"), "number")).alias("e164"),
        phones.extension("phone").alias("extension"),
        "status",
    )


def _normalize_national_number() -> Column:
    """Build the full number from ``digits``, which has no exit prefix but may have a calling code."""
    digits = col("digits")
    after_code = phones.strip_prefix(digits, "calling_code")
    may_include_code = after_code.isNotNull() & ~equal_null(
        "trunk_prefix", "calling_code"
    )
    length_match = coalesce(
        _null_unless_national_length(digits), _null_unless_national_length(after_code)
    )
    national_number = when(may_include_code, length_match).otherwise(
        _strip_trunk_prefix(digits)
    )
    return concat("calling_code", national_number)


def _normalize_international_number() -> Column:
    """Build the full number from ``abroad``, handling any trunk zero after the calling code."""
    after_country_code, after_parsed_code = (
        phones.strip_prefix("abroad", code)
        for code in (col("calling_code"), phones.extract_calling_code(col("dialled")))
    )
    return (
        when(
            after_country_code.startswith("0"),
            concat("calling_code", _strip_trunk_prefix(after_country_code)),
        )
        .when(after_parsed_code.startswith("0"), None)
        .otherwise(col("abroad"))
    )


def _strip_trunk_prefix(digits: Column) -> Column:
    """Strip the trunk prefix from a national number; return null if a leading zero is ambiguous."""
    stripped = phones.strip_prefix(digits, coalesce("trunk_prefix", lit("0")))
    return coalesce(
        when(col("trunk_prefix").isin("", "0"), stripped),
        _null_unless_national_length(stripped),
        when(
            ~digits.startswith("0"),
            coalesce(_null_unless_national_length(digits), stripped, digits),
        ),
    )


def _null_unless_national_length(digits: Column) -> Column:
    return when(length(digits) == col("national_length"), digits)


def _normalize_country() -> Column:
    return nullif(lower(strip_whitespace("country")), lit(""))


def _compute_shares_by_country(df: DataFrame, status: Column) -> DataFrame:
    counts = df.groupBy("country", status.alias("verdict")).agg(
        count("*").alias("listings")
    )
    country_total = F.sum("listings").over(Window.partitionBy("country"))
    return counts.withColumn("share", col("listings") / country_total)
