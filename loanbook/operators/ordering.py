"""Distributed ranks and running totals.

A standard window processes each group in a single task. These operators range-partition the rows
into similarly sized partitions, compute within each, and add the totals of preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName, as_column, alias_columns, or_zero
from loanbook.operators.joins import broadcast_if_small, join_null_safe
from loanbook.storage.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each measure.

    ``order_by`` must be unique within each group. Large groups span multiple partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    partition_keys = [*within, "_slice"]
    partition_window = Window.partitionBy(*partition_keys)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {name: F.sum(measure) for name, measure in measures.items()}
    local_running = {
        f"running_{name}": total.over(running_window) for name, total in sums.items()
    }
    if num_partitions <= 1:
        totals = {
            f"total_{name}": total.over(partition_window)
            for name, total in sums.items()
        }
        return partitioned.withColumns({**local_running, **totals}).drop("_slice")

    # Hashing the partition IDs would assign several ranges to some tasks and none to others.
    with_local_totals = partitioned.repartitionById(
        num_partitions, "_slice"
    ).withColumns(local_running)
    offsets = _partition_offsets(
        partitioned.groupBy(*partition_keys).agg(*alias_columns(sums)),
        within,
        list(measures),
    )
    global_running = {
        f"running_{name}": F.col(f"_before_{name}") + F.col(f"running_{name}")
        for name in measures
    }
    return (
        join_null_safe(with_local_totals, broadcast_if_small(offsets), partition_keys)
        .withColumns(global_running)
        .drop("_slice", *[f"_before_{name}" for name in measures])
    )


def _partition_offsets(
    subtotals: DataFrame, within: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the sum of preceding partitions and the group total for each partition of a group."""
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        *within,
        "_slice",
        *[
            or_zero(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )


def rank_at_percentile(count: ColumnOrName, percent: Column | int) -> Column:
    """Compute ``ceil(count * percent / 100)`` using integer arithmetic."""
    return F.call_function("div", as_column(count) * percent + 99, F.lit(100))


def contains_rank(rank: ColumnOrName, count_col: str) -> Column:
    """Check if a :func:`running_totals` row representing ``count_col`` ties contains ``rank``."""
    max_rank = F.col(f"running_{count_col}")
    return (max_rank - F.col(count_col) < as_column(rank)) & (
        as_column(rank) <= max_rank
    )
