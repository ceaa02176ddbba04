"""Join and union helpers that scale safely with table size."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import or_zero
from loanbook.storage.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.loanbook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp")


def fits_in_broadcast(materialized: DataFrame) -> bool:
    """Check if a materialized table fits the broadcast limit, at 8 bytes per field plus strings."""
    row_bytes = F.lit(8 * (len(materialized.columns) + 1))
    for name, dtype in materialized.dtypes:
        if dtype not in _FIXED_WIDTH_TYPES:
            row_bytes += or_zero(F.octet_length(F.col(name).cast("string")))
    limit_bytes = materialized.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    estimated_bytes = materialized.agg(or_zero(F.sum(row_bytes))).first()[0]
    return estimated_bytes <= int(limit_bytes or DEFAULT_BROADCAST_LIMIT)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is within the size limit.

    Adaptive query execution alone learns the size only after shuffling the loan-level side of the
    join. A lookup over the limit falls back to a shuffle join, where Spark splits skewed keys.
    """
    lookup = materialize(lookup)
    return F.broadcast(lookup) if fits_in_broadcast(lookup) else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    first, *others = dfs
    combined = first.select("*")
    for df in others:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined


def join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row; empty inputs contribute nulls."""
    combined = union_by_name(summaries)
    return combined.agg(
        *[F.first(name, ignorenulls=True).alias(name) for name in combined.columns]
    )
