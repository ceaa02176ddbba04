"""Interest income versus credit losses on matured loans.

Ratios are computed from aggregated totals, before funding and operating costs.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import clamp, alias_columns, or_zero
from loanbook.functions.dates import calendar_months
from loanbook.functions.rates import safe_rate
from loanbook.operators.populations import (
    benchmark_loans,
    default_measures,
    matured_loans,
)
from loanbook.operators.segments import aggregate_by_segment, drop_null_segments

ECONOMICS_SEGMENTS = ("grade", "term", "purpose")
MAX_RECEIPT_MONTHS = 120
_BISECTION_STEPS = 60

# Maps each output total to the fact table column it sums.
_TOTAL_SOURCE_COLUMNS = {
    "total_cash_received": "total_payment",
    "principal_received": "principal_received",
    "interest_received": "interest_received",
    "late_fees_received": "late_fees_received",
    "gross_recoveries": "recoveries",
    "collection_cost": "collection_recovery_fee",
    "net_recoveries": "net_recovery",
    "principal_recoveries_applied": "principal_recovery_applied",
    "gross_principal_shortfall": "gross_principal_shortfall",
    "net_credit_loss": "net_credit_loss",
}

# Segment mart measures, in output order.
_SEGMENT_MEASURES = """
    loans funded_exposure defaults default_rate interest_received net_recoveries
    principal_recoveries_applied gross_principal_shortfall net_credit_loss net_credit_loss_rate
    observed_recovery_rate observed_lgd_proxy interest_income_rate_proxy loss_to_interest_ratio
    pricing_cushion_proxy net_cash_return_proxy net_cash_multiple
""".split()


@cache
def _economics_measures() -> dict[str, Column]:
    risk_measures = default_measures()
    totals = {name: F.sum(column) for name, column in _TOTAL_SOURCE_COLUMNS.items()}
    funded = risk_measures["exposure"]
    shortfall = totals["gross_principal_shortfall"]
    loss = totals["net_credit_loss"]
    interest = totals["interest_received"]
    net_cash = totals["total_cash_received"] - totals["collection_cost"]
    return {
        "loans": risk_measures["loans"],
        "funded_exposure": funded,
        "defaults": risk_measures["defaults"],
        "default_rate": risk_measures["default_rate"],
        **totals,
        "observed_recovery_rate": safe_rate(
            totals["principal_recoveries_applied"], shortfall
        ),
        "observed_lgd_proxy": safe_rate(loss, shortfall),
        "net_credit_loss_rate": safe_rate(loss, funded),
        "interest_income_rate_proxy": safe_rate(interest, funded),
        "loss_to_interest_ratio": safe_rate(loss, interest),
        "pricing_cushion_proxy": safe_rate(interest - loss, funded),
        "net_cash_return_proxy": safe_rate(F.sum("net_cash_return"), funded),
        "net_cash_multiple": safe_rate(net_cash, funded),
    }


def credit_economics_summary(loans: DataFrame) -> DataFrame:
    """Return one row of cash, recovery, loss and pricing measures."""
    return matured_loans(loans).agg(*alias_columns(_economics_measures()))


def segment_economics(
    loans: DataFrame, segment_types: Sequence[str] = ECONOMICS_SEGMENTS
) -> DataFrame:
    """Aggregate interest, recoveries, losses and returns by segment."""
    measures = _economics_measures()
    selected = {name: measures[name] for name in _SEGMENT_MEASURES}
    return drop_null_segments(
        aggregate_by_segment(matured_loans(loans), segment_types, selected)
    )


def cohort_cash_yield(loans: DataFrame) -> DataFrame:
    """Compute the annual growth factor by vintage, grade and term, assuming level payments.

    Loans that paid for the same number of months share a schedule, so each cohort is aggregated
    to at most 120 schedules before solving for its rate.
    """
    cohort_keys = ("issue_year", "grade", "term_months")
    months_paid = F.coalesce(
        calendar_months("issue_date", "last_payment_date"), "term_months"
    )
    receipts = or_zero("total_payment") - or_zero("collection_recovery_fee")
    totals = {
        "loans": F.count("*"),
        "funded_exposure": F.sum("funded_amount"),
        "net_receipts": F.sum(F.greatest(receipts, F.lit(0.0))),
    }
    cohorts = (
        benchmark_loans(loans)
        .filter(F.col("funded_amount") > 0)
        .groupBy(
            *cohort_keys, clamp(months_paid, 1, MAX_RECEIPT_MONTHS).alias("months")
        )
        .agg(*alias_columns(totals))
        .groupBy(*cohort_keys)
        .agg(
            *[F.sum(name).alias(name) for name in totals],
            F.sort_array(F.collect_list(F.struct("months", "net_receipts"))).alias(
                "schedules"
            ),
        )
    )
    rate = _solve_monthly_log_rate(
        F.col("schedules"), F.col("net_receipts"), F.col("funded_exposure")
    )
    growth_factor = F.when(F.col("net_receipts") > 0, F.exp(rate * 12))
    return cohorts.select(
        *cohort_keys, *totals, growth_factor.alias("annual_growth_factor")
    )


def _present_value(schedules: Column, rate: Column) -> Column:
    """Discount level monthly payments at a continuously compounded monthly rate."""

    def add_present_value(acc: Column, schedule: Column) -> Column:
        annuity_factor = safe_rate(-F.expm1(-rate * schedule["months"]), F.expm1(rate))
        instalment = schedule["net_receipts"] / schedule["months"]
        return acc + F.when(instalment > 0, instalment * annuity_factor).otherwise(0.0)

    return F.aggregate(schedules, F.lit(0.0), add_present_value)


def _solve_monthly_log_rate(
    schedules: Column, receipts: Column, funded: Column
) -> Column:
    """Use bisection to find the rate at which present value equals the funded amount.

    The rate is bounded by the rates implied by receiving all cash in the first or the last month.
    """
    first_month_rate = F.log(receipts / funded)
    last_month_rate = first_month_rate / MAX_RECEIPT_MONTHS
    interval_width = F.abs(first_month_rate - last_month_rate)

    def refine_rate(rate: Column, step: Column) -> Column:
        delta = interval_width / F.pow(2.0, step + 1)
        return rate + F.when(_present_value(schedules, rate) > funded, delta).otherwise(
            -delta
        )

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_STEPS))
    return F.aggregate(steps, (first_month_rate + last_month_rate) / 2, refine_rate)
