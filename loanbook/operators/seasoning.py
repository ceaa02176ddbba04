"""Credit risk by loan age, so that loans with different seasoning can be compared."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total_over
from loanbook.functions.columns import clamp, alias_columns, or_zero
from loanbook.functions.dates import calendar_months
from loanbook.functions.exact import from_exact, sum_exact, to_exact
from loanbook.functions.rates import expected_loss, safe_rate, stressed_pd
from loanbook.operators.benchmark import (
    benchmark_from_pools,
    benchmark_rates,
    history_totals,
)
from loanbook.operators.expected_loss import apply_scenarios, loss_totals
from loanbook.operators.populations import is_graded, is_matured, is_open, is_resolved
from loanbook.policy import STANDARD_POLICY, Policy, Scenario
from loanbook.storage.scratch import materialize

_LIFE_TABLE_KEYS = ("grade", "term_months")


def _clamp_to_term(months: Column) -> Column:
    return clamp(months, 0, F.col("term_months")).cast("int")


def _age_at_last_payment() -> Column:
    return _clamp_to_term(calendar_months("issue_date", "last_payment_date"))


def _has_schedule() -> Column:
    """Check that both the issue month and the term are known."""
    return F.col("contractual_maturity_date").isNotNull()


def _aggregate_by_cohort_and_age(
    loans: DataFrame, cohort_keys: Sequence[str], age: Column, **measures: Column
) -> DataFrame:
    """Aggregate by cohort and age, filling missing ages up to the term with null measures."""
    measures_by_age = F.map_from_entries(
        F.collect_list(F.struct("age_months", F.struct(*measures)))
    )
    return (
        loans.groupBy(*cohort_keys, age.alias("age_months"))
        .agg(*alias_columns(measures))
        .groupBy(*cohort_keys)
        .agg(measures_by_age.alias("by_age"))
        .withColumn("age_months", F.explode(F.sequence(F.lit(0), "term_months")))
        .withColumn("at_age", F.try_element_at("by_age", "age_months"))
        .select(*cohort_keys, "age_months", "at_age.*")
    )


def vintage_loss_curves(loans: DataFrame) -> DataFrame:
    """Compute cumulative charge-offs and losses by age for each issue year and term.

    A charge-off is dated at the loan's last payment. ``fully_observed`` marks the ages that every
    loan in the cohort has reached; beyond them the curve can still rise.
    """
    cohort_keys = ("issue_year", "term_months")
    age_totals = _aggregate_by_cohort_and_age(
        loans.filter(_has_schedule() & F.col("funded_amount").isNotNull()),
        cohort_keys,
        age=F.when(F.col("is_charged_off"), _age_at_last_payment()).otherwise(0),
        loans_placed=F.count("*"),
        funded=F.sum("funded_amount"),
        charge_offs=F.count_if("is_charged_off"),
        loss=F.sum("net_credit_loss"),
        youngest=F.min("months_on_book"),
    )
    cohort_window = Window.partitionBy(*cohort_keys)
    cumulative_window = cohort_window.orderBy("age_months")
    cohort_size = total_over("loans_placed", *cohort_keys)
    charge_offs = or_zero(F.sum("charge_offs").over(cumulative_window))
    loss = or_zero(F.sum("loss").over(cumulative_window))
    return age_totals.select(
        *cohort_keys,
        "age_months",
        *alias_columns(
            cohort_loans=cohort_size,
            cumulative_charge_offs=charge_offs,
            cumulative_net_loss=loss,
            charge_off_rate=charge_offs / cohort_size,
            loss_rate=safe_rate(loss, total_over("funded", *cohort_keys)),
            fully_observed=F.min("youngest").over(cohort_window) >= F.col("age_months"),
        ),
    )


def remaining_life_pd(loans: DataFrame) -> DataFrame:
    """Build a life table per grade and term, with default and payoff as competing risks.

    Open loans are right-censored at their current age. ``remaining_pd`` is the probability that a
    loan defaults at or after an age, given that it has survived to that age.
    """
    observed = loans.withColumn("has_ended", is_resolved()).filter(
        is_graded() & _is_observed()
    )
    return _life_table(
        observed.withColumns({"final_age": _final_age(), "loans": F.lit(1)})
    )


def _is_observed() -> Column:
    return _has_schedule() & (F.col("has_ended") | is_open())


def _final_age() -> Column:
    current_age = _clamp_to_term(F.col("months_on_book"))
    return F.when(F.col("has_ended"), _age_at_last_payment()).otherwise(current_age)


def _life_table(observed: DataFrame) -> DataFrame:
    """Build a life table from counts of ``loans`` that exit the risk set at ``final_age``."""
    has_ended = F.col("has_ended")
    is_default = F.col("is_default_strict")
    loan_count = F.col("loans")
    age_totals = _aggregate_by_cohort_and_age(
        observed,
        _LIFE_TABLE_KEYS,
        age=F.col("final_age"),
        leaving=F.sum(loan_count),
        defaults=F.sum(F.when(has_ended & is_default, loan_count)),
        payoffs=F.sum(F.when(has_ended & ~is_default, loan_count)),
    )
    age_desc_window = Window.partitionBy(*_LIFE_TABLE_KEYS).orderBy(
        F.desc("age_months")
    )
    at_risk = or_zero(F.sum("leaving").over(age_desc_window))
    hazards = age_totals.select(
        *_LIFE_TABLE_KEYS,
        "age_months",
        *alias_columns(
            at_risk=at_risk,
            defaults=or_zero("defaults"),
            payoffs=or_zero("payoffs"),
            default_hazard=or_zero(safe_rate("defaults", at_risk)),
            payoff_hazard=or_zero(safe_rate("payoffs", at_risk)),
        ),
    )

    def accumulate_pd(next_month_pd: Column, month: Column) -> Column:
        survival = F.greatest(
            1 - month["default_hazard"] - month["payoff_hazard"], F.lit(0.0)
        )
        return F.least(month["default_hazard"] + survival * next_month_pd, F.lit(1.0))

    remaining_hazards = F.collect_list(
        F.struct("default_hazard", "payoff_hazard")
    ).over(age_desc_window)
    return (
        hazards.withColumn("months_ahead", remaining_hazards)
        .withColumn(
            "remaining_pd", F.aggregate("months_ahead", F.lit(0.0), accumulate_pd)
        )
        .drop("months_ahead")
    )


def _pools_by_age(loans: DataFrame) -> DataFrame:
    """Pre-aggregate graded loans to the grain needed by benchmarks, life table and open book."""
    is_open_with_schedule = is_open() & _has_schedule()
    age_columns = alias_columns(
        final_age=F.when(_is_observed(), _final_age()),
        age_months=F.when(
            is_open_with_schedule, _clamp_to_term(F.col("months_on_book"))
        ),
    )
    exposure = sum_exact(to_exact(F.when(is_open(), F.col("outstanding_principal"))))
    totals = alias_columns(loans=F.count("*"), exact_exposure=exposure)
    return (
        loans.filter(is_graded())
        .withColumns({"has_ended": is_resolved(), "is_history": is_matured()})
        .groupBy(
            *_LIFE_TABLE_KEYS, *age_columns, "has_ended", "is_default_strict", is_open()
        )
        .agg(*totals, *history_totals(F.col("is_history")))
    )


def remaining_life_expected_loss(
    loans: DataFrame, scenarios: Sequence[Scenario], policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute expected loss per scenario and grade using the PDs from :func:`remaining_life_pd`.

    A loan without a term or issue month has no life table match and falls back to its lifetime PD.
    The input is scanned once.
    """
    age_pools = materialize(_pools_by_age(loans))
    join_keys = [*_LIFE_TABLE_KEYS, "age_months"]
    life_table = _life_table(age_pools.filter("final_age IS NOT NULL"))
    open_pools = (
        age_pools.filter(is_open())
        .withColumn("exposure_at_default", from_exact("exact_exposure"))
        .join(benchmark_rates(benchmark_from_pools(age_pools, policy)), "grade")
        .join(life_table.select(*join_keys, "remaining_pd"), join_keys, "left")
    )
    unstressed_pd = F.coalesce("remaining_pd", "benchmark_pd")
    pd = stressed_pd(unstressed_pd, "pd_multiplier", "is_default_strict")
    totals = loss_totals()
    lifetime_loss = totals.pop("expected_loss")
    remaining_life_loss = F.sum(
        expected_loss("exposure_at_default", pd, "scenario_lgd")
    )
    measures = alias_columns(
        totals,
        benchmark_expected_loss=lifetime_loss,
        remaining_life_expected_loss=remaining_life_loss,
        loss_multiple=safe_rate(remaining_life_loss, lifetime_loss),
    )
    return (
        apply_scenarios(open_pools, scenarios)
        .groupBy("scenario_key", "grade")
        .agg(*measures)
    )
