"""Sensitivity analysis across a table of alternative policies, in one pass over the loans.

A policy classifies loans only by status and maturity date. Loans are pre-aggregated by those
columns, and each policy is then joined to the totals of the statuses it lists.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import sum_if, total_over
from loanbook.functions.columns import broken_rules, alias_columns, or_zero
from loanbook.functions.rates import (
    expected_loss,
    percentage_point_change,
    safe_rate,
    stressed_pd,
)
from loanbook.operators.benchmark import pooled_priors, smooth_grades
from loanbook.operators.fact import unpaid_principal
from loanbook.operators.populations import is_graded
from loanbook.operators.scenarios import explode_scenarios
from loanbook.policy import Scenario

STANDARD_KEY = "standard"
_MATURITY = "contractual_maturity_date"


def validate_policies(policies: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and a ``broken_rules`` array for missing or out-of-range settings."""
    lgd = F.col("fallback_lgd")
    exposure = F.col("lgd_smoothing_exposure")
    rules = {
        "snapshot_date is set": F.col("snapshot_date").isNotNull(),
        "fallback_lgd is in (0, 1]": (lgd > 0) & (lgd <= 1),
        "lgd_smoothing_exposure is finite and positive": (exposure > 0)
        & (exposure < math.inf),
        "pd_smoothing_observations is at least 0": F.col("pd_smoothing_observations")
        >= 0,
    }
    violations = broken_rules(
        {rule: ~condition.eqNullSafe(True) for rule, condition in rules.items()}
    )
    validated = policies.withColumn("broken_rules", violations)
    return validated.withColumn("valid", F.size("broken_rules") == 0)


def invalid_policies(policies: DataFrame) -> DataFrame:
    """Return the ``policy_key`` and ``broken_rules`` of each policy that fails validation."""
    return (
        validate_policies(policies)
        .filter(~F.col("valid"))
        .select("policy_key", "broken_rules")
    )


def _is_in_status_class(status_class: str) -> Column:
    """Check whether the policy assigns the row's loan status to the given class."""
    return F.array_contains(
        f"{status_class}_statuses", F.col("loan_status")
    ).eqNullSafe(True)


def _join_status_totals(
    policies: DataFrame, totals: DataFrame, *status_classes: str
) -> DataFrame:
    """Join policies to the totals of their statuses in the given classes, keeping unmatched ones."""
    status_arrays = [
        F.coalesce(f"{name}_statuses", F.array()) for name in status_classes
    ]
    statuses = F.explode_outer(F.array_distinct(F.concat(*status_arrays)))
    return policies.withColumn("loan_status", statuses).join(
        totals, "loan_status", "left"
    )


def policy_default_sensitivity(loans: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute resolved and matured default rates using each policy's statuses and snapshot date."""
    eligible = loans.filter(
        F.col("issue_date").isNotNull() & F.col("funded_amount").isNotNull()
    )
    totals = eligible.groupBy("loan_status", _MATURITY).count()
    is_default = _is_in_status_class("default")
    is_mature = F.col(_MATURITY) <= F.col("snapshot_date")
    counts = alias_columns(
        resolved_loans=or_zero(F.sum("count")),
        resolved_defaults=or_zero(sum_if(is_default, "count")),
        matured_loans=or_zero(sum_if(is_mature, "count")),
        matured_defaults=or_zero(sum_if(is_mature & is_default, "count")),
    )
    resolved_rate = safe_rate("resolved_defaults", "resolved_loans")
    matured_rate = safe_rate("matured_defaults", "matured_loans")
    is_standard = F.col("policy_key") == STANDARD_KEY
    standard_rate = F.max(F.when(is_standard, matured_rate)).over(Window.partitionBy())
    rates = {
        "resolved_default_rate": resolved_rate,
        "matured_default_rate": matured_rate,
        "default_rate_change_pp": percentage_point_change(resolved_rate, matured_rate),
        "vs_standard_pp": percentage_point_change(standard_rate, matured_rate),
    }
    policy_totals = _join_status_totals(policies, totals, "default", "non_default")
    return policy_totals.groupBy("policy_key").agg(*counts).withColumns(rates)


def policy_loss_sensitivity(
    loans: DataFrame, policies: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Compute stressed expected loss under each policy, re-estimating the benchmarks for each.

    Invalid policies are kept, with null results and their violations in ``broken_rules``.
    """
    validated = validate_policies(policies)
    benchmarks = _benchmarks_by_policy(loans, validated.filter("valid"))
    pd = stressed_pd("benchmark_pd", "pd_multiplier", F.lit(False))
    defaulted_loss = F.col("defaulted_balance") * F.col("benchmark_lgd")
    loss = F.sum(
        defaulted_loss + expected_loss("performing_balance", pd, "benchmark_lgd")
    )
    exposure = F.sum(F.col("defaulted_balance") + F.col("performing_balance"))
    policy_benchmarks = validated.select("policy_key", "valid", "broken_rules").join(
        benchmarks.filter(F.col("open_loans") > 0), "policy_key", "left"
    )
    return (
        explode_scenarios(policy_benchmarks, scenarios)
        .groupBy("policy_key", "scenario_key", "valid", "broken_rules")
        .agg(
            F.when(F.col("valid"), or_zero(F.sum("open_loans"))).alias("loans"),
            exposure.alias("exposure_at_default"),
            loss.alias("expected_loss"),
            safe_rate(loss, exposure).alias("expected_loss_rate"),
        )
    )


def _benchmarks_by_policy(loans: DataFrame, policies: DataFrame) -> DataFrame:
    """Compute benchmarks and open balances per policy and grade."""
    has_balance = F.col("outstanding_principal") > 0
    maturity_date = F.when(F.col("funded_amount").isNotNull(), F.col(_MATURITY)).alias(
        _MATURITY
    )
    unrecovered = F.greatest(unpaid_principal() - F.col("net_recovery"), F.lit(0.0))
    measures = alias_columns(
        records=F.count("*"),
        unpaid=F.sum(unpaid_principal()),
        unrecovered=F.sum(unrecovered),
        owing=F.count_if(has_balance),
        balance=sum_if(has_balance, "outstanding_principal"),
    )
    totals = (
        loans.filter(is_graded())
        .groupBy("loan_status", "grade", maturity_date)
        .agg(*measures)
    )

    is_default = _is_in_status_class("default")
    is_open = _is_in_status_class("open")
    is_matured = (is_default | _is_in_status_class("non_default")) & (
        F.col(_MATURITY) <= F.col("snapshot_date")
    )
    is_charge_off = is_matured & _is_in_status_class("charged_off")
    conditional_sums = {
        "reference_loans": (is_matured, "records"),
        "defaults": (is_matured & is_default, "records"),
        "gross_principal_shortfall": (is_charge_off, "unpaid"),
        "net_credit_loss": (is_charge_off, "unrecovered"),
        "open_loans": (is_open, "owing"),
        "defaulted_balance": (is_open & is_default, "balance"),
        "performing_balance": (is_open & ~is_default, "balance"),
    }
    setting_columns = (
        "fallback_lgd",
        "pd_smoothing_observations",
        "lgd_smoothing_exposure",
    )
    grade_totals = (
        _join_status_totals(policies, totals, "default", "non_default", "open")
        .groupBy("policy_key", *setting_columns, "grade")
        .agg(
            *[
                or_zero(sum_if(*args)).alias(name)
                for name, args in conditional_sums.items()
            ]
        )
    )
    fallback_lgd, pd_weight, lgd_weight = map(F.col, setting_columns)
    priors = pooled_priors(
        lambda column: total_over(column, "policy_key"), fallback_lgd
    )
    return smooth_grades(grade_totals, priors, pd_weight, lgd_weight)
