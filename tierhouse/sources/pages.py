"""Extract records from a paginated API request log.

A fetch reads pages from page 1 up to the first empty array. The accepted response for a page is
the first attempt within the retry limit that has a non-error status and a JSON array of objects as
its body. If any of these pages has no accepted response, the fetch is incomplete and yields no
records, so a partial download is never mistaken for a snapshot.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    equal_null,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from tierhouse.functions.documents import (
    count_records,
    object_shapes,
    parse_records,
    extract_undeclared_fields,
)
from tierhouse.operators.keyed import lookup_join
from tierhouse.runtime import materialize
from tierhouse.sources.api import FIRST_ERROR_STATUS, MAX_ATTEMPTS

DOCUMENT_KEY = ("fetch_id", "page", "attempt")


def compute_page_outcomes(
    log: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the accepted response and the number of failed attempts for each page.

    ``attempt`` and ``records`` describe the accepted response and are null if there is none. The
    result covers each logged page, the page after it and page 1, so every gap in a fetch appears
    as a page without a response. It is materialized to avoid parsing the bodies on every use.
    """
    within_limit = col("attempt").between(1, max_attempts)
    is_successful = within_limit & (col("status") < FIRST_ERROR_STATUS)
    attempts = log.select(
        "fetch_id",
        col("page").alias("logged_page"),
        when(within_limit, col("attempt")).alias("attempt"),
        when(is_successful, count_records("body")).alias("records"),
    )
    expected_pages = expr(
        "array_distinct(array(logged_page, try_add(logged_page, 1), 1))"
    )
    logged_attempt = expr("if(page = logged_page, attempt, NULL)")
    valid_attempt = when(isnotnull("records"), logged_attempt)
    failed_attempts = expr(
        "filter(tried, number -> attempt IS NULL OR number < attempt)"
    )
    return materialize(
        attempts.withColumn("page", explode(expected_pages))
        .filter("page >= 1")
        .groupBy("fetch_id", "page")
        .agg(
            F.min(valid_attempt).alias("attempt"),
            min_by("records", valid_attempt).alias("records"),
            # The set is bounded by max_attempts.
            collect_set(logged_attempt).alias("tried"),
        )
        .select(
            *DOCUMENT_KEY,
            "records",
            array_size(failed_attempts).alias("failed_attempts"),
        )
    )


def build_fetch_report(pages: DataFrame) -> DataFrame:
    """Return each fetch's completion status, last page, record count and failed attempt count.

    The last page is found by aggregation, which avoids scanning a fetch's pages in a single task.
    """
    last_pages = (
        pages.filter("records IS NULL OR records = 0")
        .groupBy("fetch_id")
        .agg(
            F.min("page").alias("last_page"),
            min_by(isnotnull("records"), "page").alias("complete"),
        )
    )
    return (
        lookup_join(pages, last_pages, ["fetch_id"], "inner")
        .filter("page <= last_page")
        .groupBy("fetch_id", "complete", "last_page")
        .agg(
            F.sum(expr("if(complete, records, 0)")).alias("records"),
            F.sum("failed_attempts").alias("failed_attempts"),
        )
    )


def summarize_attempt_outcomes(log: DataFrame) -> DataFrame:
    """Return the count and share of requests by outcome for each attempt number."""
    status = col("status")
    outcome = (
        when(status.isNull(), "no_answer")
        .when(status == HTTPStatus.TOO_MANY_REQUESTS.value, "throttled")
        .when(status >= FIRST_ERROR_STATUS, "error_status")
        .when(isnull(count_records("body")), "corrupt_body")
        .otherwise("answered")
    )
    counts = log.groupBy("attempt", outcome.alias("outcome")).agg(
        count("*").alias("requests")
    )
    attempt_total = F.sum("requests").over(Window.partitionBy("attempt"))
    return counts.withColumn("share", col("requests") / attempt_total)


def extract_fetched_records(
    log: DataFrame,
    pages: DataFrame,
    fetches: DataFrame,
    schema: StructType,
    undeclared_column: str | None = None,
) -> DataFrame:
    """Return the records of complete ``fetches``, with their page and 1-based position on it.

    Fields not in the schema are dropped, or kept in a map column if ``undeclared_column`` is given.
    """
    complete = fetches.filter("complete").selectExpr(
        "fetch_id AS complete_id", "last_page"
    )
    data_pages = pages.join(
        complete, expr("fetch_id = complete_id AND page < last_page"), "semi"
    )
    records = parse_records("body", schema)
    columns = ["col.*"]
    if undeclared_column:
        undeclared = extract_undeclared_fields("body", schema).alias(undeclared_column)
        records = arrays_zip(records.alias("known"), undeclared)
        columns = ["col.known.*", f"col.{undeclared_column}"]
    return (
        log.join(data_pages, list(DOCUMENT_KEY), "semi")
        .select("fetch_id", "page", posexplode(records))
        .selectExpr("fetch_id", "page", "pos + 1 AS position", *columns)
    )


def get_issued_requests(
    log: DataFrame, pages: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the logged requests issued under the pagination rules, with an ``accepted`` flag.

    A fetch with no such request gets a placeholder row with attempt 0, so it is still reported as
    incomplete.
    """
    last_pages = build_fetch_report(pages).select("fetch_id", "last_page")
    requested = lookup_join(pages, last_pages, ["fetch_id"], "inner").filter(
        "page <= last_page"
    )
    issued = (
        log.join(
            requested.selectExpr("fetch_id", "page", "attempt AS answer"),
            ["fetch_id", "page"],
        )
        .filter(f"attempt BETWEEN 1 AND ifnull(answer, {max_attempts})")
        .select(*log.columns, equal_null("attempt", "answer").alias("accepted"))
    )
    unlogged = pages.filter("page = 1 AND attempt IS NULL AND failed_attempts = 0")
    placeholders = unlogged.selectExpr(
        "fetch_id", "page", "0 AS attempt", "false AS accepted"
    )
    return issued.unionByName(placeholders, allowMissingColumns=True)


def scan_documents(log: DataFrame, schema: StructType) -> DataFrame:
    """Parse the records of every HTTP 200 response, whether or not its fetch completed.

    A body that is not an array of objects yields one row with position 0 and ``corrupt`` set to
    true; no partial records are recovered from it.
    """
    records = coalesce(parse_records("body", schema), array(lit(None).cast(schema)))
    is_corrupt = isnull("col")
    return (
        log.filter(_is_http_ok())
        .select(*DOCUMENT_KEY, posexplode(records))
        .select(
            *DOCUMENT_KEY,
            when(is_corrupt, 0).otherwise(col("pos") + 1).alias("position"),
            is_corrupt.alias("corrupt"),
            "col.*",
        )
    )


def corrupt_documents(log: DataFrame) -> DataFrame:
    """Return the key and raw body of each HTTP 200 response that is not an array of objects."""
    return log.filter(_is_http_ok() & isnull(count_records("body"))).select(
        *DOCUMENT_KEY, "body"
    )


def profile_schema_drift(log: DataFrame, schema: StructType) -> DataFrame:
    """Count objects by field and JSON type, including those that lack a declared field.

    There are few distinct shapes, so objects are aggregated by shape before exploding the fields.
    """
    shapes = (
        log.filter(_is_http_ok())
        .select(inline(object_shapes("body")))
        .groupBy("fields", "json_types")
        .count()
    )
    all_fields = concat("fields", array_except(lit(schema.names), "fields"))
    has_later_duplicate = array_contains(
        F.slice("fields", col("index") + 2, array_size("fields")), col("field")
    )
    json_type = coalesce(get("json_types", "index"), lit("absent"))
    return (
        shapes.select("*", posexplode(all_fields).alias("index", "field"))
        .filter(~has_later_duplicate)
        .groupBy("field", json_type.alias("json_type"))
        .agg(F.sum("count").alias("objects"))
        .withColumn("declared", col("field").isin(schema.names))
    )


def _is_http_ok() -> Column:
    return col("status") == HTTPStatus.OK.value
