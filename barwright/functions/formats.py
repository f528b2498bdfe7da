"""Number formatting for reports. Ties round away from zero, and nulls render as a dash."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_string,
    lit,
    when,
)

NULL_PLACEHOLDER = "—"


def _format_number(value: Column, decimals: int, pattern: str) -> Column:
    # Round first, because format_number uses half-even rounding.
    return call_function("format_number", F.round(value, decimals), lit(pattern))


def money_text(amount: Column) -> Column:
    """Format as dollars: ``$1,235`` if >= 1000, else 2-4 decimals (``$12.50``, ``-$0.1235``)."""
    abs_amount = F.abs(amount)
    digits = when(amount >= 1000, _format_number(abs_amount, 0, "#,##0")).otherwise(
        _format_number(abs_amount, 4, "#,##0.00##")
    )
    return coalesce(
        concat(when(amount < 0, "-$").otherwise("$"), digits), lit(NULL_PLACEHOLDER)
    )


def profit_text(amount: Column) -> Column:
    """Format P&L as dollars with a plus sign for gains; zero and null render as a dash."""
    signed = concat(when(amount > 0, "+").otherwise(""), money_text(amount))
    return when(amount != 0, signed).otherwise(NULL_PLACEHOLDER)


def quantity_text(quantity: Column) -> Column:
    """Format with up to four decimals and no separators or trailing zeros: ``2.5``, ``1200``."""
    return coalesce(_format_number(quantity, 4, "0.####"), lit(NULL_PLACEHOLDER))


def number_text(value: Column) -> Column:
    """Format a double with two decimals; a small negative value keeps its sign as ``-0.00``."""
    return when(value.isNull(), NULL_PLACEHOLDER).otherwise(
        format_string("%.2f", value + 0.0)
    )


def percent_text(percent: Column) -> Column:
    """Format the absolute value of a percentage, such as ``2.34%``; null renders as ``0.00%``."""
    return format_string("%.2f%%", F.abs(coalesce(percent, lit(0.0))))
