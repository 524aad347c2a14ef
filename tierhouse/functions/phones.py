"""Column expressions for parsing and normalizing phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    startswith,
    substr,
    translate,
    when,
)

# Length limits for an international number, including the calling code.
MIN_DIGITS = 8
MAX_DIGITS = 15

_EXTENSION = r"(?i)(?:extension|ext\.?|x|#)\s*([0-9]+)\s*\z"
_EXIT_PREFIX = r"\A[^0-9+]*(?:\+|00)"
_WRITTEN_CALLING_CODE = _EXIT_PREFIX + r"([1-9][0-9]{0,2})[^0-9]"


def extract_phone_digits(phone: Column | str) -> Column:
    """Remove all characters other than 0-9 from a phone number."""
    return regexp_replace(phone, "[^0-9]+", "")


def normalize_phone(phone: Column | str) -> Column:
    """Normalize to the silver format: ``+`` and the digits, or just ``+`` if there are none."""
    return concat(lit("+"), extract_phone_digits(phone))


def classify_phone_digits(digits: Column) -> Column:
    """Return the reason the digits are not a valid international number, or ``plausible``."""
    return (
        when(digits.isNull(), "missing")
        .when(digits == "", "no_digits")
        .when(digits.startswith("0"), "leading_zero")
        .when(length(digits) < MIN_DIGITS, "too_short")
        .when(length(digits) > MAX_DIGITS, "too_long")
        .otherwise("plausible")
    )


def _fullwidth_to_ascii(phone: Column | str) -> Column:
    return translate(phone, "＋０１２３４５６７８９", "+0123456789")


def extension(phone: Column | str) -> Column:
    """Return the digits of a trailing ``ext. 12``, ``x12`` or ``#12``, or null if there is none."""
    return nullif(regexp_extract(_fullwidth_to_ascii(phone), _EXTENSION, 1), lit(""))


def extract_dialled_number(phone: Column | str) -> Column:
    """Convert full-width digits to ASCII and remove any extension and ``(0)`` trunk prefix."""
    return regexp_replace(_fullwidth_to_ascii(phone), _EXTENSION + r"|\(0\)", " ")


def is_international(dialled_number: Column) -> Column:
    """Check for a ``+`` or ``00`` prefix, which indicates the number includes a calling code."""
    return dialled_number.rlike(_EXIT_PREFIX)


def extract_calling_code(dialled_number: Column) -> Column:
    """Return the calling code if it is delimited, as in ``+44 20 ...``, or null otherwise."""
    return nullif(regexp_extract(dialled_number, _WRITTEN_CALLING_CODE, 1), lit(""))


def strip_exit_prefix(dialled_number: Column) -> Column:
    """Return the digits of a number without its leading ``+`` or ``00`` exit prefix."""
    return extract_phone_digits(regexp_replace(dialled_number, _EXIT_PREFIX, ""))


def strip_prefix(digits: Column | str, prefix: Column | str) -> Column:
    """Remove the prefix, or return null if the digits do not start with it."""
    return when(startswith(digits, prefix), substr(digits, length(prefix) + 1))
