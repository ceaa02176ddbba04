"""Maturity bias in default rates caused by loans that have not reached contractual maturity.

Recent loans are resolved only if they terminated early, and defaults tend to occur early.
Comparing all resolved loans with fully matured loans measures that bias.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total_over
from loanbook.functions.columns import clamp, alias_columns, or_zero
from loanbook.functions.dates import calendar_months
from loanbook.functions.rates import (
    compare_rates,
    percentage_point_change,
    relative_change,
    safe_rate,
)
from loanbook.operators.joins import join_summaries, union_by_name
from loanbook.operators.populations import (
    default_measures,
    is_matured,
    is_resolved,
    resolved_loans,
)

MIN_VINTAGE_LOANS = 100
_RATES = ("resolved_default_rate", "matured_default_rate")


def _aggregate_resolved_and_matured(loans: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the ``resolved_`` and ``matured_`` variants of each default measure in one pass."""
    scopes = {
        "resolved": default_measures(),
        "matured": default_measures(among=F.col("is_contractually_mature")),
    }
    agg_exprs = [
        measures[name].alias(f"{scope}_{name}")
        for name in scopes["resolved"]
        for scope, measures in scopes.items()
    ]
    return resolved_loans(loans).groupBy(*group_cols).agg(*agg_exprs)


def executive_summary(loans: DataFrame) -> DataFrame:
    """Return a single-row comparison of resolved and fully matured loans."""
    return _aggregate_resolved_and_matured(loans).withColumns(
        {
            "matured_population_retention_rate": safe_rate(
                "matured_loans", "resolved_loans"
            ),
            "default_rate_change_pp": percentage_point_change(*_RATES),
            "default_rate_relative_change": relative_change(*_RATES),
        }
    )


def population_funnel(loans: DataFrame) -> DataFrame:
    """Return a single row of raw, resolved and matured record counts and shares."""
    counts = alias_columns(
        raw_rows=F.count("*"),
        resolved_loans=F.count_if(is_resolved()),
        matured_loans=F.count_if(is_matured()),
    )
    return _with_funnel_shares(loans.agg(*counts))


def funnel_from_marts(quality: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute :func:`population_funnel` from the stored quality and executive summaries."""
    raw_row_count = quality.filter(F.col("metric") == "raw_rows")
    counts = join_summaries(
        raw_row_count.select(F.col("value").cast("long").alias("raw_rows")),
        summary.select("resolved_loans", "matured_loans"),
    )
    return _with_funnel_shares(counts)


def _with_funnel_shares(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "resolved_share": safe_rate("resolved_loans", "raw_rows"),
            "matured_share": safe_rate("matured_loans", "raw_rows"),
            "retention_rate": safe_rate("matured_loans", "resolved_loans"),
        }
    )


def exposure_rate_shift(summary: DataFrame) -> DataFrame:
    """Compute maturity bias weighted by funded principal from the executive summary."""
    shift = compare_rates(
        "resolved_exposure_default_rate", "matured_exposure_default_rate"
    )
    return summary.select(shift.alias("shift")).select("shift.*")


def vintage_maturity_bias(
    loans: DataFrame, min_loans: int = MIN_VINTAGE_LOANS
) -> DataFrame:
    """Compute the maturity filter's retention rate and default rate impact per issue year."""
    return _aggregate_resolved_and_matured(loans, "issue_year").select(
        "issue_year",
        "resolved_loans",
        "matured_loans",
        safe_rate("matured_loans", "resolved_loans").alias("retention_rate"),
        *_RATES,
        percentage_point_change(*_RATES).alias("change_pp"),
        relative_change(*_RATES).alias("relative_change"),
        (F.col("matured_loans") >= min_loans).alias("comparable"),
    )


def maturity_cutoff_sweep(
    loans: DataFrame, start: date = date(2010, 1, 1), end: date = date(2019, 4, 1)
) -> DataFrame:
    """Summarize the matured population at each month-end cutoff from ``start`` to ``end``.

    Each loan is counted once, at the first cutoff it meets, and the monthly totals are then summed
    cumulatively. Loans that meet no cutoff go into an overflow bucket after the last step.
    """
    num_steps = (end.year - start.year) * 12 + end.month - start.month + 1
    maturity_step = F.coalesce(
        calendar_months(F.lit(start), "contractual_maturity_date"), F.lit(num_steps)
    )
    measures = ("loans", "defaults", "exposure")
    maturing = (
        resolved_loans(loans)
        .groupBy(clamp(maturity_step, 0, num_steps).alias("step"))
        .agg(*alias_columns(default_measures()))
    )
    step_spine = loans.sparkSession.range(num_steps, numPartitions=1)
    step_spine = step_spine.select(F.col("id").cast("int").alias("step"))
    by_step = union_by_name([maturing, step_spine]).groupBy("step")
    by_step = by_step.agg(*[or_zero(F.sum(name)).alias(name) for name in measures])

    matured = {name: F.sum(name).over(Window.orderBy("step")) for name in measures}
    matured_rate = safe_rate(matured["defaults"], matured["loans"])
    resolved_rate = safe_rate(total_over("defaults"), total_over("loans"))
    by_cutoff = by_step.select(
        "step",
        F.last_day(F.add_months(F.lit(start), "step")).alias("cutoff_date"),
        *[total.alias(f"matured_{name}") for name, total in matured.items()],
        matured_rate.alias("default_rate"),
        safe_rate(matured["loans"], total_over("loans")).alias("retention_rate"),
        percentage_point_change(resolved_rate, matured_rate).alias("change_pp"),
    )
    return by_cutoff.filter(F.col("step") < num_steps).drop("step")
