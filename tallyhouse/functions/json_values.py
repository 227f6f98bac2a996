"""Strict JSON parsing for string columns, built on Spark's ``variant`` type.

A variant distinguishes numbers from quoted strings, and one unexpected member does not invalidate the others.
Duplicate keys resolve to the last value, which requires a session set up by ``tallyhouse.session.configure_session``.

Spark rounds numbers that are very long or have an exponent, and rejects very deep nesting. Such numbers, and digests
of values beyond the depth limit, are therefore encoded as strings prefixed with a NUL marker; a real string that starts
with NUL is escaped with a second one. Read scalars with the ``as_`` functions, which strip the marker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    signum,
    struct,
    to_json,
    try_element_at,
    when,
)

from tallyhouse.functions.sql import sql_let, sql_text

ESCAPED_MARKER = r"\u0000"
ESCAPED_DIGEST_MARKER = f"{ESCAPED_MARKER}#"

# A variant stores a number exactly if it has no exponent and at most this many digits on either side of the point.
EXACT_DIGITS = 18
# Spark's JSON parser limits.
MAX_DEPTH = 998
MAX_KEY_LENGTH = 50_000
MAX_TEXT_BYTES = 16 * 2**20

STRING = r'"(?:[^"\\]++|\\.)*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
EXACT_NUMBER_PATTERN = (
    rf"-?[0-9]{{1,{EXACT_DIGITS}}}+(?:\.[0-9]{{1,{EXACT_DIGITS}}}+)?+(?![0-9eE])"
)
# Captures any text that needs no marker, then the next number or string value contents that need one.
NEXT_TOKEN_TO_MARK_PATTERN = (
    rf'\G((?:[^-"0-9]++|(?!"\\u0000){STRING}|{STRING}(?=\s*+:)|{EXACT_NUMBER_PATTERN})*+)'
    rf'(?:({NUMBER_PATTERN})(?!\s*+:)|"((?:[^"\\]++|\\.)*+)")'
)


def parse_document(text: str) -> Column:
    """Parse a string column into a variant, returning null unless the entire string is one well-formed JSON value.

    Raises an error instead if Spark cannot parse the string and it exceeds the key length or size limit.
    """
    return expr(parse_document_sql(text))


def parse_document_sql(text: str, raises: bool = True) -> str:
    """Build SQL for ``parse_document``. If ``raises`` is false, input over the parser limits also yields null."""
    candidate_pattern = sql_text(
        rf"[0-9](?:[eE][-+]?[0-9]++\s*+(?:[\]}},]|$)|[0-9]{{{EXACT_DIGITS}}})|\\u0000"
    )
    replacement = sql_text(r'$1"\\u0000$2$3"')
    marked = f"IF({text} RLIKE {candidate_pattern}, regexp_replace({text}, {sql_text(NEXT_TOKEN_TO_MARK_PATTERN)}, {replacement}), {text})"
    long_key_pattern = sql_text(rf'(?<!\\)"(?:[^"\\]|\\.){{{MAX_KEY_LENGTH},}}+"\s*+:')
    flattened = sql_let("flat", _digest_deep_values("marked"), _whole("flat"))
    error = "raise_error('A JSON text exceeds the limits of the parser: ' || left(marked, 100))"
    fallback = f"""CASE
        WHEN octet_length(marked) > {MAX_TEXT_BYTES} OR marked RLIKE {long_key_pattern} THEN {error if raises else "NULL"}
        WHEN regexp_count(marked, '[\\\\[{{]') >= {MAX_DEPTH} THEN {flattened} END"""
    return sql_let("marked", marked, f"coalesce({_whole('marked')}, {fallback})")


def is_json_object_sql(text: str) -> str:
    """Build a SQL predicate that checks whether a string column is a single well-formed JSON object."""
    starts_with_brace = rf"startswith(trim(LEADING ' \t\r\n' FROM {text}), '{{')"
    return f"(({starts_with_brace} AND ({_is_fully_parsed_sql(text, _parse_with_checksum_sql(text))} OR {parse_document_sql(text)} IS NOT NULL)) IS TRUE)"


def members(value: Column) -> Column:
    """Return an object's members as a map of variants, or null for any other value."""
    return value.try_cast("map<string,variant>")


def get_array_elements(value: Column) -> Column:
    """Return an array's elements as variants, or null for any other value."""
    return value.try_cast("array<variant>")


def get_member(value: Column, key: str) -> Column:
    """Return an object member by key, or null if the key is missing or the value is not an object."""
    return try_element_at(members(value), lit(key))


def as_text(value: Column) -> Column:
    """Return a decoded string, a number's exact digits, null for JSON null, or the JSON text of any other value."""
    return regexp_replace(value.cast("string"), r"\A\x00", "")


def as_string(value: Column) -> Column:
    """Return a decoded JSON string, or null for any other value."""
    return when(to_json(value).rlike(r'\A"(?!\\u0000[^\\])'), as_text(value))


def as_number(value: Column) -> Column:
    """Return a JSON number's exact digits as a string, or null for quoted or non-numeric values."""
    return when(to_json(value).rlike(r'\A(?:"\\u0000)?[-0-9]'), as_text(value))


def as_decimal(value: Column, precision: int, scale: int) -> Column:
    """Cast a JSON number to decimal, rounding half away from zero; null on overflow or if quoted or non-numeric."""
    direct_cast = to_json(value).try_cast(f"decimal({precision},{scale})")
    return coalesce(direct_cast, round_to_decimal(as_number(value), precision, scale))


def round_to_decimal(number: Column, precision: int, scale: int) -> Column:
    """Cast a numeric string of any length and exponent to decimal, rounding half away from zero; null on overflow."""
    # Handle extreme values by magnitude, since an exact cast would compute a huge power of ten.
    magnitude = F.abs(number.try_cast("double"))
    bounded = when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude < 10.0 ** (precision + 1), number
    )
    return bounded.try_cast(f"decimal({precision},{scale})")


def compare_numbers(number: Column, other: Column) -> Column:
    """Compare two numeric strings exactly: negative if ``number`` is smaller, zero if equal, positive if greater."""
    (sign, magnitude), (other_sign, other_magnitude) = map(
        _parse_sign_and_magnitude, (number, other)
    )
    exact = (
        when(sign != other_sign, sign - other_sign)
        .when(magnitude > other_magnitude, sign)
        .when(magnitude < other_magnitude, -sign)
    )
    approx = number.cast("double")
    other_approx = other.cast("double")
    return when(approx == other_approx, exact.otherwise(0)).otherwise(
        signum(approx - other_approx)
    )


def is_integer(number: Column) -> Column:
    """Check whether a numeric string represents an exact integer."""
    sign, magnitude = _parse_sign_and_magnitude(number)
    return (
        ~number.rlike("[.eE]")
        | (sign == 0)
        | (magnitude["point"] >= length(magnitude["digits"]))
    )


def canonicalize_json(text: str) -> Column:
    """Return the canonical form of a JSON string, or null if it is malformed.

    Normalizes whitespace, key order, escapes, duplicate keys and number formatting.
    """
    return expr(canonical_sql(parse_document_sql(text)))


def canonical_sql(value: str) -> str:
    """Build SQL for the canonical JSON of a ``parse_document`` result. Values beyond the depth limit remain digests."""
    token_pattern = sql_text(f'{STRING}:?|[^"]++')
    marked_number = sql_text(r'\A"\\u0000[-0-9].*"\z')
    marked_string = sql_text(r'(?s)\A"\\u0000\\.*"\z')
    payload = f"substr(token, {len(ESCAPED_MARKER) + 2}, length(token) - {len(ESCAPED_MARKER) + 2})"
    unmarked = f"""CASE WHEN token RLIKE {marked_number} THEN {sql_let("number", payload, _normalize_number("number"))}
                        WHEN token RLIKE {marked_string} THEN '"' || {payload} || '"' ELSE token END"""
    normalized = f"array_join(transform(regexp_extract_all(compact, {token_pattern}, 0), token -> {unmarked}), '')"
    has_markers = f"contains(compact, {sql_text(ESCAPED_MARKER)})"
    return sql_let(
        "compact", f"to_json({value})", f"IF({has_markers}, {normalized}, compact)"
    )


def _parse_sign_and_magnitude(number: Column) -> tuple[Column, Column]:
    """Return the sign and a struct of ``point`` (decimal offset from the first digit) and significant ``digits``."""
    digits = regexp_replace(regexp_replace(number, "[eE].*|[-.]", ""), "^0+", "")
    exponent = coalesce(
        regexp_extract(number, "[eE](.*)", 1).try_cast("double"), lit(0)
    )
    point_offset = (
        length(digits) - length(regexp_extract(number, "[.]([0-9]*)", 1)) + exponent
    )
    sign = when(digits == "", 0).when(number.startswith("-"), -1).otherwise(1)
    return sign, struct(
        point_offset.alias("point"), rtrim(digits, lit("0")).alias("digits")
    )


def _normalize_number(number: str) -> str:
    """Build SQL to format a number as a variant would if it fits, otherwise as significant digits and an exponent."""
    digits = f"trim(LEADING '0' FROM regexp_replace({number}, '[eE].*|[-.]', ''))"
    raw_exponent = f"try_cast(regexp_extract({number} || 'e0', '[eE]([-+0-9]+)') AS DECIMAL(37, 0))"
    significand = "trim(TRAILING '0' FROM digits)"
    exponent = f"{raw_exponent} + (length(digits) - length({significand}) - length(regexp_extract({number}, '[.]([0-9]+)')))"
    fixed_point = f"to_json(CAST(CAST({number} AS DECIMAL({2 * EXACT_DIGITS}, {EXACT_DIGITS})) AS VARIANT))"
    formatted = f"""CASE WHEN digits = '' THEN '0'
        WHEN exponent BETWEEN -{EXACT_DIGITS} AND {EXACT_DIGITS} - length({significand}) THEN {fixed_point}
        WHEN exponent IS NULL THEN {number}
        ELSE concat_ws('e', IF(startswith({number}, '-'), '-', '') || {significand}, nullif(exponent, 0)) END"""
    return sql_let("digits", digits, sql_let("exponent", exponent, formatted))


def _digest_deep_values(text: str) -> str:
    """Build SQL that parses each value at a multiple of ``MAX_DEPTH`` separately and replaces it with its digest."""
    token_pattern = sql_text(rf"[\[\]{{}}]|(?:{STRING}|[^\[\]{{}}])++")
    depth_delta = "CASE WHEN piece IN ('[', '{') THEN 1 WHEN piece IN (']', '}') THEN -1 ELSE 0 END"
    nested_value = sql_let("layer", "state.layers[0] || piece", _whole("layer"))
    digest = f"""'"' || {sql_text(ESCAPED_DIGEST_MARKER)} || sha2(to_json({nested_value}), 256) || '"'"""
    layers = f"""CASE
        WHEN {depth_delta} > 0 AND state.depth = size(state.layers) * {MAX_DEPTH} THEN concat(array(piece), state.layers)
        WHEN {depth_delta} < 0 AND size(state.layers) > 1 AND state.depth = (size(state.layers) - 1) * {MAX_DEPTH} + 1
            THEN concat(array(state.layers[1] || {digest}), slice(state.layers, 3, size(state.layers)))
        ELSE concat(array(state.layers[0] || piece), slice(state.layers, 2, size(state.layers))) END"""
    return f"""aggregate(
        regexp_extract_all({text}, {token_pattern}, 0),
        struct(0 AS depth, array('') AS layers),
        (state, piece) -> struct(state.depth + {depth_delta} AS depth, {layers} AS layers),
        state -> IF(state.depth = 0, state.layers[0], NULL))"""


def _whole(text: str) -> str:
    value = f"IF({_is_fully_parsed_sql(text, 'wrapped')}, try_variant_get(wrapped, '$[0]', 'variant'), NULL)"
    return sql_let("wrapped", _parse_with_checksum_sql(text), value)


def _parse_with_checksum_sql(text: str) -> str:
    # Spark's parser ignores trailing content after the first value. Wrap the input in an array, followed by
    # its hash as an unpredictable sentinel, to verify that it is exactly one complete value.
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def _is_fully_parsed_sql(text: str, wrapped: str) -> str:
    return f"try_variant_get({wrapped}, '$[1]', 'bigint') <=> xxhash64({text})"
