"""Monetary totals that do not depend on summation order.

Floating-point sums vary with partitioning, by more than the reconciliation tolerance on a large
book, and adding then retracting an amount may leave a residual. Control totals and incrementally
maintained marts therefore sum *exact amounts*: a decimal, plus a double remainder for whatever the
decimal cannot represent, which avoids rounding and overflow. Other totals use plain doubles,
which are several times faster to sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName, as_column, alias_columns, or_zero

_AMOUNT_TYPE = "decimal(26,8)"
_TOTAL_TYPE = "decimal(38,8)"


def to_exact(amount: ColumnOrName) -> Column:
    """Convert a double to an exact amount struct."""
    amount = as_column(amount)
    units = or_zero(amount.try_cast(_AMOUNT_TYPE))
    return F.struct(*alias_columns(units=units, rest=amount - units.cast("double")))


def sum_exact(amount: ColumnOrName) -> Column:
    """Sum exact amounts into an exact total that can be stored or rolled up further."""
    amount = as_column(amount)
    return F.struct(
        *alias_columns(
            units=F.sum(amount["units"]).cast(_TOTAL_TYPE), rest=F.sum(amount["rest"])
        )
    )


def from_exact(amount: ColumnOrName) -> Column:
    """Convert an exact amount struct back to a double."""
    amount = as_column(amount)
    return amount["units"].cast("double") + amount["rest"]


def exact_total(amount: ColumnOrName) -> Column:
    """Sum doubles so that the result does not depend on partitioning."""
    return from_exact(sum_exact(to_exact(amount)))
