"""Strict parsing of the provider's string values. Invalid values become null.

Spark's casts are too permissive (they accept ``NaN``, full-width digits and date-only strings),
so each value is validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
_PLAIN_NUMBER = rf"^{_MANTISSA}\z"
_SCIENTIFIC_NUMBER = rf"^{_MANTISSA}[eE][+-]?[0-9]+\z"
_SCIENTIFIC_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)[eE](.+)"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_LENGTH_WITHOUT_ZONE = len("yyyy-MM-dd HH:mm:ss")


def parse_timestamp(column: str) -> Column:
    """Parse an ISO-style timestamp with an optional zone offset, defaulting to UTC."""
    trimmed = f"trim({column})"
    with_zone = f"IF(length({trimmed}) = {_LENGTH_WITHOUT_ZONE}, concat({trimmed}, 'Z'), {trimmed})"
    return F.expr(
        f"CASE WHEN {trimmed} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({with_zone} AS TIMESTAMP) END"
    )


def parse_price(column: str) -> Column:
    """Parse a number as ``decimal(12,4)``, rounding half away from zero. Returns null on overflow."""
    trimmed = f"trim({column})"
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    decimal_value = f"try_cast({trimmed} AS DECIMAL(12, 4))"
    # Check the magnitude first, since expanding an extreme exponent digit by digit can hang.
    return F.expr(f"""
        CASE WHEN {trimmed} RLIKE r'{_PLAIN_NUMBER}' THEN {decimal_value}
             WHEN {trimmed} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN
                 CASE WHEN {magnitude} < 1e-6 THEN CAST(0 AS DECIMAL(12, 4))
                      WHEN {magnitude} < 1e9 THEN {decimal_value} END
        END""")


def parse_volume(column: str) -> Column:
    """Parse a number as ``bigint``, truncating toward zero. Returns null on overflow.

    The fractional part is removed from the string before casting to avoid precision loss.
    """
    trimmed = f"trim({column})"
    magnitude = f"abs(try_cast({trimmed} AS DOUBLE))"
    integer_part = f"substring_index({trimmed}, '.', 1)"
    sign, int_digits, frac_digits, exponent = (
        f"regexp_extract({trimmed}, r'{_SCIENTIFIC_PARTS}', {group})"
        for group in (1, 2, 3, 4)
    )
    expanded_digits = f"rpad(concat({int_digits}, {frac_digits}), length({int_digits}) + CAST({exponent} AS INT), '0')"
    return F.expr(f"""
        CASE WHEN {trimmed} RLIKE r'{_PLAIN_NUMBER}' THEN
                 IF({integer_part} IN ('', '+', '-'), 0, try_cast({integer_part} AS BIGINT))
             WHEN {trimmed} RLIKE r'{_SCIENTIFIC_NUMBER}' THEN
                 CASE WHEN {magnitude} < 1 THEN 0
                      WHEN {magnitude} < 1e19 THEN try_cast(concat({sign}, '0', {expanded_digits}) AS BIGINT)
                 END
        END""")
