"""Number formatting for the credit review. Rounds half to even and propagates nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName, as_column

# Money units in ascending order: (scale, decimal places, suffix).
_MONEY_UNITS = ((1e3, 1, "K"), (1e6, 1, "M"), (1e9, 2, "B"))


def format_money(amount: ColumnOrName) -> Column:
    """Format as ``$123``, ``$1.2K``, ``$-1.2M`` or ``$1.23B``, by magnitude before rounding."""
    amount = as_column(amount)
    text = F.format_number(amount, 0)
    for scale, decimals, suffix in _MONEY_UNITS:
        # Round in units of the last displayed digit, where ties are exactly representable.
        rounded = F.rint(amount / (scale / 10**decimals)) / 10**decimals
        abbreviated = F.concat(F.format_number(rounded, decimals), F.lit(suffix))
        text = F.when(F.abs(amount) >= scale, abbreviated).otherwise(text)
    return F.concat(F.lit("$"), text)


def format_decimal(value: ColumnOrName, decimals: int = 2) -> Column:
    """Format with a fixed number of decimal places and no thousands separators."""
    return F.replace(F.format_number(value, decimals), F.lit(","))


def format_percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a percentage: 0.1487 gives ``14.87%``."""
    return F.concat(format_decimal(as_column(fraction) * 100), F.lit("%"))


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with thousands separators."""
    return F.format_number(count, 0)
