"""Ratios, rate comparisons and the expected-loss formula."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName, as_column, alias_columns


def safe_rate(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null if the denominator is null or zero."""
    return F.try_divide(numerator, denominator)


def percentage_point_change(baseline: ColumnOrName, comparison: ColumnOrName) -> Column:
    """Return the change between two rates in percentage points: 0.15 to 0.20 is 5."""
    return (as_column(comparison) - as_column(baseline)) * 100


def relative_change(baseline: ColumnOrName, comparison: ColumnOrName) -> Column:
    """Return the change as a fraction of the baseline: 0.15 to 0.20 is one third."""
    return safe_rate(as_column(comparison) - as_column(baseline), baseline)


def compare_rates(baseline: ColumnOrName, comparison: ColumnOrName) -> Column:
    """Return a struct of both rates with their percentage-point and relative change."""
    return F.struct(
        *alias_columns(
            baseline_rate=baseline,
            comparison_rate=comparison,
            change_percentage_points=percentage_point_change(baseline, comparison),
            relative_change=relative_change(baseline, comparison),
        )
    )


def smoothed_rate(
    events: ColumnOrName,
    total: ColumnOrName,
    prior: ColumnOrName,
    prior_weight: Column | float,
) -> Column:
    """Shrink ``events / total`` toward a prior. Returns the prior if neither has any weight."""
    prior = as_column(prior)
    smoothed = safe_rate(
        as_column(events) + prior * prior_weight, as_column(total) + prior_weight
    )
    return F.coalesce(smoothed, prior)


def stressed_pd(
    pd: ColumnOrName, multiplier: ColumnOrName, in_default: ColumnOrName
) -> Column:
    """Apply a stress multiplier to a probability of default (PD), capping the result at 1.

    Returns 1 if the loan is already in default or its PD is null.
    """
    scaled_pd = F.least(as_column(pd) * as_column(multiplier), F.lit(1.0))
    return F.when(as_column(in_default), 1.0).otherwise(scaled_pd)


def expected_loss(
    exposure: ColumnOrName, pd: ColumnOrName, lgd: ColumnOrName
) -> Column:
    """Compute exposure * PD * LGD. Out-of-range inputs fail the job rather than misstate a loss."""
    exposure = as_column(exposure)
    pd = as_column(pd)
    lgd = as_column(lgd)
    return (
        F.when(exposure < 0, F.raise_error("expected loss of a negative exposure"))
        .when(
            ~pd.between(0, 1), F.raise_error("expected loss with a PD outside 0 to 1")
        )
        .when(
            ~lgd.between(0, 1),
            F.raise_error("expected loss with an LGD outside 0 to 1"),
        )
        .otherwise(exposure * pd * lgd)
    )
