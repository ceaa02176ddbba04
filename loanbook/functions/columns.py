"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(
    columns: Mapping[str, ColumnOrName] | None = None, **kwargs: ColumnOrName
) -> list[Column]:
    """Alias each expression with its key, for ``select``, ``agg`` and ``struct``."""
    return [
        as_column(expr).alias(name)
        for name, expr in {**(columns or {}), **kwargs}.items()
    ]


def or_zero(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def clamp(value: ColumnOrName, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def broken_rules(rules: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names of rules whose violation condition is true."""
    names = [F.when(rules[name], name).otherwise("") for name in sorted(rules)]
    return F.array_remove(F.array(*names), "")


def with_split_codegen(columns: Mapping[str, Column]) -> dict[str, Column]:
    """Wrap expressions so a wide projection's generated methods are small enough to compile.

    Whole-stage codegen emits one JVM method, but subexpression elimination moves a repeated
    expression into its own method and evaluates it once. Filters don't, so don't filter on these.
    """
    return {name: F.greatest(expr, expr) for name, expr in columns.items()}


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expression to block predicate pushdown through an expensive projection.

    A pushed-down filter would re-evaluate every expression it references. Depending on the
    partition ID makes the projection nondeterministic, so Spark leaves the filter above it.
    """
    return F.when(F.spark_partition_id() >= 0, expr)
