"""Spark expressions for exact, arbitrary-precision percentage arithmetic.

Spark decimals are limited to 38 digits, but even the thousandth digit can affect rounding. Percentages are therefore
parsed into nine-digit groups and applied by long multiplication, which keeps intermediate values within 64 bits.
"""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, expr, lit, pmod, shiftright

from tallyhouse.functions.sql import sql_let

GROUP_DIGITS = 9
# Larger factors can be clamped, since this one already overflows every non-zero 32-bit amount.
MAX_FACTOR = 4 * 10**9
# Likewise, shifting the decimal point further than this from the first digit, in either direction, has no effect.
MAX_POINT_SHIFT = 12


def parse_percentage(text: str) -> Column:
    """Parse a numeric SQL string (optional sign, decimal point and exponent) and divide by 100; null stays null.

    Returns a struct of the ``sign``, the integer part ``whole``, and fractional ``groups``, least significant first.
    """
    mantissa = f"regexp_extract({text}, '[0-9.]+', 0)"
    digits = f"trim(LEADING '0' FROM replace({mantissa}, '.', ''))"
    exponent = f"coalesce(try_cast(split_part(lower({text}), 'e', 2) AS DOUBLE), 0)"
    point_offset = (
        f"length(digits) - length(split_part({mantissa}, '.', 2)) + {exponent} - 2"
    )
    clamped_offset = (
        f"INT(least(greatest({point_offset}, -{MAX_POINT_SHIFT}), {MAX_POINT_SHIFT}))"
    )

    integer_part = (
        f"least(BIGINT('0' || rpad(digits, greatest(point, 0), '0')), {MAX_FACTOR})"
    )
    fraction = (
        "repeat('0', greatest(-point, 0)) || substr(digits, greatest(point, 0) + 1)"
    )
    chunks = f"regexp_extract_all({fraction}, '.{{1,{GROUP_DIGITS}}}', 0)"
    groups = (
        f"reverse(transform({chunks}, part -> BIGINT(rpad(part, {GROUP_DIGITS}, '0'))))"
    )
    parsed = f"struct(IF(startswith({text}, '-'), -1L, 1L) AS sign, {integer_part} AS whole, {groups} AS groups)"
    return expr(
        f"IF({text} IS NULL, NULL, {sql_let('digits', digits, sql_let('point', clamped_offset, parsed))})"
    )


def apply_percentage_change(amount: Column, percentage: Column) -> Column:
    """Adjust a 32-bit ``amount`` by a percentage from ``parse_percentage``, rounding ties towards positive infinity.

    The result is exact if it fits in 32 bits. Otherwise it is an unspecified 64-bit value outside that range.
    """
    signed_amount = percentage["sign"] * amount

    def propagate_carry(carry: Column, group: Column) -> Column:
        product = 2 * signed_amount * group + carry
        return call_function(
            "div", product - pmod(product, 10**GROUP_DIGITS), lit(10**GROUP_DIGITS)
        )

    half_units = aggregate(percentage["groups"], lit(0).cast("bigint"), propagate_carry)
    return amount + signed_amount * percentage["whole"] + shiftright(half_units + 1, 1)
