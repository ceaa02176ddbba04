"""Population stability index (PSI): drift of each vintage relative to the training period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, sum_if
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.operators.segments import RISK_SEGMENTS, SEGMENT_KEYS, unpivot_segments
from loanbook.policy import LAST_TRAINING_YEAR

# Floor on each bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001


def population_stability_index(binned: DataFrame, in_baseline: Column) -> DataFrame:
    """Compute the PSI of each ``issue_year`` and ``segment_type`` against the baseline years.

    Each ``segment_value`` is a bin, including null. ``psi`` is null if there is no baseline.
    """
    group_keys = ("issue_year", "segment_type")
    all_years = F.collect_set("issue_year").over(Window.partitionBy("segment_type"))
    bin_aggregates = alias_columns(
        by_year=F.map_from_entries(F.collect_list(F.struct("issue_year", "count"))),
        baseline=or_zero(sum_if(in_baseline, "count")),
        all_years=F.first("all_years"),
    )
    bins = (
        binned.groupBy(*SEGMENT_KEYS, "issue_year")
        .count()
        .withColumn("all_years", all_years)
        .groupBy(*SEGMENT_KEYS)
        .agg(*bin_aggregates)
        .withColumn("issue_year", F.explode("all_years"))
        .withColumn("loans", or_zero(F.try_element_at("by_year", "issue_year")))
        .filter(F.col("loans") + F.col("baseline") > 0)
    )

    def floored_share(count_column: str) -> Column:
        share = share_of(count_column, *group_keys)
        return F.when(share < MIN_SHARE, MIN_SHARE).otherwise(share)

    actual = floored_share("loans")
    expected = floored_share("baseline")
    return (
        bins.withColumn("divergence", (actual - expected) * F.log(actual / expected))
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                loans=F.sum("loans"), bins=F.count("*"), psi=F.sum("divergence")
            )
        )
    )


def population_drift(
    loans: DataFrame,
    segment_types: Sequence[str] = RISK_SEGMENTS,
    last_baseline_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Compute borrower mix drift for each post-baseline vintage, regardless of loan outcome."""
    in_baseline = F.col("issue_year") <= last_baseline_year
    dated_loans = loans.filter(F.col("issue_year").isNotNull())
    drift = population_stability_index(
        unpivot_segments(dated_loans, segment_types), in_baseline
    )
    return drift.filter(~in_baseline & F.col("psi").isNotNull())
