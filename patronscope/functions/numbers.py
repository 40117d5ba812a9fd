"""Parsing of mixed-format number text: money, rates and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Symbols stripped before parsing: percent, thousands comma, pound, dollar, euro.
STRIP_SYMBOLS = "%,£$€"
# Accepted number shape after stripping: optional sign, digits with optional
# fraction or a bare fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = r"(?i)^[+-]?(inf|infinity)$"


def parse_number(col: Column, scale_percent: bool = True) -> Column:
    """Parse text such as '$1,234.50', '12%' or ' 87 ' into a double.

    Bad values become null (never an error, ANSI mode or not). When
    ``scale_percent`` is set, a value whose trimmed text ends with '%' is
    divided by 100.
    """
    trimmed = F.trim(col)
    stripped = F.translate(trimmed, STRIP_SYMBOLS, "")
    value = (
        F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))
        .when(
            stripped.rlike(INFINITY_PATTERN),
            F.when(stripped.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))),
        )
    )
    if scale_percent:
        value = F.when(trimmed.endswith("%"), value / F.lit(100.0)).otherwise(value)
    return value


def numeric_value(col: Column, dtype: DataType, scale_percent: bool = True) -> Column:
    """Numeric view of a column: numbers as they are, text parsed, NaN as null."""
    if isinstance(dtype, NumericType):
        as_double = col.cast("double")
        return F.when(F.isnan(as_double), F.lit(None)).otherwise(as_double)
    if isinstance(dtype, StringType):
        return parse_number(col, scale_percent)
    return F.lit(None).cast("double")


def response_flag(col: Column) -> Column:
    """Campaign response text to 1/0: 'yes' -> 1, 'no' -> 0 after trim and lower-case."""
    v = F.lower(F.trim(col))
    return F.when(v == "yes", F.lit(1)).when(v == "no", F.lit(0)).otherwise(F.lit(None).cast("int"))


def round_half_even(col: Column, digits: int) -> Column:
    """Round like pandas/numpy (half to even on the scaled value)."""
    return F.bround(col, digits)
