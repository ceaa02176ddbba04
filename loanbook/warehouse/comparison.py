"""Compare mart metrics between builds to show the effect of a new extract or policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import clamp, alias_columns
from loanbook.functions.rates import relative_change
from loanbook.operators.joins import union_by_name
from loanbook.warehouse.build import Build
from loanbook.warehouse.marts import MARTS, Mart

# Floating-point sums may differ by this fraction between two builds of identical data.
_RELATIVE_TOLERANCE = 1e-9
# Cap the tolerance so a difference of one loan is always reported, however large the count.
_MAX_ABSOLUTE_TOLERANCE = 0.5


def diff_mart_metrics(old_build: Build, new_build: Build) -> DataFrame:
    """Return one row per mart metric that differs between two builds or exists in only one.

    ``row_key`` lists the key values of the metric's row. Check results are compared as 0 or 1.
    """
    builds = {"before": old_build, "after": new_build}
    metrics = union_by_name(
        _unpivot_metrics(build, mart, side)
        for side, build in builds.items()
        for mart in MARTS.values()
    )
    before, after = map(F.col, builds)
    is_within_tolerance = F.abs(after - before) <= clamp(
        _RELATIVE_TOLERANCE * F.abs(before),
        _RELATIVE_TOLERANCE,
        _MAX_ABSOLUTE_TOLERANCE,
    )
    return (
        metrics.groupBy("mart", "row_key", "metric")
        .agg(*[F.max(side).alias(side) for side in builds])
        .filter(~before.eqNullSafe(after) & ~is_within_tolerance.eqNullSafe(True))
        .withColumns(
            {
                "change": after - before,
                "relative_change": relative_change(before, after),
            }
        )
    )


def _unpivot_metrics(build: Build, mart: Mart, value_name: str) -> DataFrame:
    mart_df = build.mart(mart.name)
    metric_columns = {
        name: F.col(name).cast("double")
        for name, dtype in mart_df.dtypes
        if dtype != "string" and name not in mart.key
    }
    row_key = F.array(*[F.col(name).cast("string") for name in mart.key]).cast(
        "array<string>"
    )
    wide_df = mart_df.select(
        *alias_columns(metric_columns, mart=F.lit(mart.name), row_key=row_key)
    )
    return wide_df.unpivot(
        ["mart", "row_key"], list(metric_columns), "metric", value_name
    )
