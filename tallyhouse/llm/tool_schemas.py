"""JSON Schema validation implemented as Spark expressions."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    to_json,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions import json_values

# Validation keywords are enforced; annotation keywords are accepted but ignored.
VALIDATION_KEYWORDS = {
    *("type", "enum", "minimum", "maximum", "minLength", "maxLength", "pattern"),
    *(
        "properties",
        "required",
        "additionalProperties",
        "items",
        "minItems",
        "maxItems",
    ),
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """The rules of ``schema`` that a JSON value breaks, each as its path and keyword, such as ``$.days: maximum``.

    An absent value breaks none. Raises ``ValueError`` for a keyword that would go unchecked.
    """
    unsupported = sorted(schema.keys() - VALIDATION_KEYWORDS - ANNOTATION_KEYWORDS)
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"Cannot check {', '.join(unsupported) or 'a schema for additional properties'} at {path}"
        )

    members = json_values.members(value)
    elements = json_values.get_array_elements(value)
    checks = _build_keyword_checks(value, members, elements, schema)
    errors = [
        when(~is_valid, f"{path}: {keyword}") for keyword, is_valid in checks.items()
    ]
    for key in schema.get("required", ()):
        errors.append(when(~map_contains_key(members, key), f"{path}.{key}: required"))
    error_arrays = [array_compact(array(*errors).cast("array<string>"))]
    for key, subschema in schema.get("properties", {}).items():
        error_arrays.append(
            violations(try_element_at(members, lit(key)), subschema, f"{path}.{key}")
        )
    if "items" in schema:
        element_errors = transform(
            elements, lambda element: violations(element, schema["items"], f"{path}[]")
        )
        error_arrays.append(coalesce(array_distinct(flatten(element_errors)), array()))
    return concat(*error_arrays)


def _build_keyword_checks(
    value: Column, members: Column, elements: Column, schema: Mapping
) -> dict[str, Column]:
    """Build a non-recursive validity check per keyword; null where the keyword does not apply to the value's type."""
    json_text = to_json(value)
    string = json_values.as_string(value)
    number = json_values.as_number(value)

    def compare_to(limit: float) -> Column:
        return json_values.compare_numbers(number, lit(str(limit)))

    def is_equal(option: object) -> Column:
        if type(option) in (int, float):
            return compare_to(option).eqNullSafe(0)
        return json_text == to_json(parse_json(lit(json.dumps(option))))

    type_checks = {
        "object": json_text.startswith("{"),
        "array": json_text.startswith("["),
        "string": string.isNotNull(),
        "number": number.isNotNull(),
        "integer": json_values.is_integer(number).eqNullSafe(True),
        "boolean": json_text.isin("true", "false"),
        "null": json_text == "null",
    }
    checks = {}
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks["type"] = reduce(
            or_, (type_checks[name] for name in type_names), value.isNull()
        )
    if "enum" in schema:
        checks["enum"] = reduce(or_, map(is_equal, schema["enum"]), value.isNull())
    if "pattern" in schema:
        checks["pattern"] = string.rlike(schema["pattern"])
    if schema.get("additionalProperties") is False:
        allowed_keys = list(schema.get("properties", {}))
        checks["additionalProperties"] = forall(
            map_keys(members), lambda key: key.isin(allowed_keys)
        )
    for min_keyword, max_keyword, compare in [
        ("minimum", "maximum", compare_to),
        ("minLength", "maxLength", lambda limit: length(string) - limit),
        ("minItems", "maxItems", lambda limit: array_size(elements) - limit),
    ]:
        if min_keyword in schema:
            checks[min_keyword] = compare(schema[min_keyword]) >= 0
        if max_keyword in schema:
            checks[max_keyword] = compare(schema[max_keyword]) <= 0
    return checks
