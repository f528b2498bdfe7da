"""Rounding and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, trim, try_divide, when

_DECIMAL_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Twice the relative error bound of a single floating-point multiplication.
_PRODUCT_ERROR = 2.0**-51


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double half up, with the same result as ``F.round`` at a fraction of its cost.

    ``F.round`` converts every double to a string and then to a BigDecimal. That is needed only
    when the scaled value is within floating-point error of a tie; all others round arithmetically.
    ``value`` is referenced several times, so assign a window aggregate to a column first.
    """
    scale = 10.0**decimals
    scaled = value * scale
    nearest = rint(scaled)
    is_unambiguous = F.abs(scaled - nearest) + F.abs(scaled) * _PRODUCT_ERROR < 0.5
    # Adding zero normalizes -0.0 to 0.0.
    return when(is_unambiguous, nearest / scale + 0.0).otherwise(
        F.round(value, decimals)
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, point and exponent; null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    trimmed = trim(text)
    number = trimmed.try_cast("double")
    return when(trimmed.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def percent_change(start: Column, end: Column) -> Column:
    """Return the percent change from ``start`` to ``end``, or null when ``start`` is zero."""
    return try_divide(end - start, start) * 100
