"""Parsing and validation of the administrative calls that change rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, posexplode, struct, transform, when

from tallyhouse.functions.ids import UUID_PATTERN
from tallyhouse.functions.json_values import (
    as_string,
    as_text,
    parse_document,
    get_array_elements,
    get_member,
    members,
    round_to_decimal,
)
from tallyhouse.functions.sql import sql_text
from tallyhouse.operators.updates import first_rejection_reason

UPDATE_RATES = "update_rates"
INDEX_RATES = "index_rates"
CLOSE_PROJECT = "close_project"

NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def filter_by_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    return calls.filter(col("kind").isin(*kinds))


def parse_rate_records(calls: DataFrame) -> DataFrame:
    """Explode the rate calls' JSON arrays into typed rows with their array positions, without validating them."""
    rate_calls = (
        filter_by_kind(calls, UPDATE_RATES).select("call_id", "argument").distinct()
    )
    percent = _extract_rate_change(col("item"))
    return rate_calls.select(
        "call_id",
        posexplode(get_array_elements(parse_document("argument"))).alias(
            "element_no", "item"
        ),
    ).select(
        "call_id",
        "element_no",
        as_string(get_member(col("item"), "employee_id")).alias("employee_id"),
        when(percent.rlike(NUMBER_PATTERN), round_to_decimal(percent, 18, 6)).alias(
            "rate_change"
        ),
    )


def validate_rate_calls(calls: DataFrame) -> DataFrame:
    """Add each call's parsed ``changes`` and rejection ``reason``, if any. One invalid element rejects the whole call.

    Percentages are kept as strings to avoid losing precision before they are applied.
    """

    def parse_change(item: Column) -> Column:
        return struct(
            members(item).isNotNull().alias("is_object"),
            lower(get_member(item, "employee_id").cast("string")).alias("employee_id"),
            _extract_rate_change(item).alias("percent"),
        )

    parsed = when(
        col("kind") == UPDATE_RATES,
        transform(get_array_elements(parse_document("argument")), parse_change),
    )
    reason = first_rejection_reason(
        {
            "missing argument": "argument IS NULL",
            "not a whole percentage": f"kind = '{INDEX_RATES}' AND argument NOT RLIKE {sql_text(INTEGER_PATTERN)}",
            "not a JSON array": f"kind = '{UPDATE_RATES}' AND changes IS NULL",
            "element is not an object": "exists(changes, c -> NOT c.is_object)",
            "employee_id is not a UUID": f"exists(changes, c -> c.employee_id NOT RLIKE {sql_text(UUID_PATTERN)})",
            "rate_change is not a number": f"exists(changes, c -> c.percent NOT RLIKE {sql_text(NUMBER_PATTERN)})",
        }
    )
    return calls.withColumn("changes", parsed).withColumn("reason", reason)


def _extract_rate_change(item: Column) -> Column:
    """Extract an element's ``rate_change`` as a full-precision string, whether or not it is quoted in the JSON."""
    return as_text(get_member(item, "rate_change"))
