"""Aggregate expressions shared by the marts."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName, as_column
from loanbook.functions.rates import safe_rate


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows matching ``condition``. Returns null, not 0, if none match."""
    return F.sum(F.when(as_column(condition), as_column(value)))


def weighted_average(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Compute a weighted mean. Rows with a null value still add their weight to the denominator."""
    return safe_rate(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def total_over(subtotal: ColumnOrName, *within: str) -> Column:
    """Sum ``subtotal`` over a window partitioned by ``within``, without rescanning the loans.

    Use this only on pre-aggregated rows, such as one per segment, year or scenario. If the row
    count grows with the data, see :mod:`loanbook.operators.ordering`.
    """
    return F.sum(subtotal).over(Window.partitionBy(*within))


def share_of(subtotal: ColumnOrName, *within: str) -> Column:
    """Return ``subtotal`` as a fraction of its group total (see :func:`total_over`)."""
    return safe_rate(subtotal, total_over(subtotal, *within))
