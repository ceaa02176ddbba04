"""Approximate statistics from fixed-size, mergeable sketches that avoid shuffling loan rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import BANDS
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.operators.segments import with_subtotals
from loanbook.schema import LOAN_FIELDS

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# 2^14 HyperLogLog registers keep the standard error of a distinct count under 1%.
DISTINCT_SKETCH_BITS = 14


def approx_loan_quantiles(
    loans: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the four banded measures per state, for reviewing band boundaries."""
    source_names = {field.name: field.source for field in LOAN_FIELDS}
    fractions = [percentile / 100 for percentile in percentiles]
    profiles = [
        F.struct(
            F.lit(source_names[band.measure]).alias("measure"),
            F.count(band.measure).alias("readable_values"),
            F.percentile_approx(band.measure, fractions, QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
        for band in BANDS.values()
    ]
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return (
        loans.groupBy("state")
        .agg(F.array(*profiles).alias("profiles"))
        .select("state", F.inline("profiles"))
        .select("*", quantiles.alias("percentile", "value"))
        .select("state", "measure", "percentile", "readable_values", "value")
    )


def approx_distinct_updated_loans(updates: DataFrame) -> DataFrame:
    """Estimate distinct loan counts in classified updates per month and state, with subtotals.

    Subtotals merge the HyperLogLog sketches, so a loan that appears in several groups counts once.
    """
    sketches = (
        updates.filter(F.col("loan_id").isNotNull())
        .groupBy(F.trunc("as_of_date", "month").alias("month_start"), "state")
        .agg(
            *alias_columns(
                rows=F.count("*"), ids=F.hll_sketch_agg("loan_id", DISTINCT_SKETCH_BITS)
            )
        )
    )
    return with_subtotals(
        sketches,
        levels={
            "cell": ["month_start", "state"],
            "month": ["month_start"],
            "state": ["state"],
        },
        measures={
            "deliveries": or_zero(F.sum("rows")),
            "approx_loans": or_zero(
                F.hll_sketch_estimate(F.hll_union_agg("ids", True))
            ),
        },
    )
