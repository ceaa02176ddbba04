"""Queries on the open book's expected loss."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import (
    benchmark,
    expected_loss,
    seasoning,
    sensitivity,
    statements,
    what_if,
)
from loanbook.plans.inputs import read_loans, read_scenarios
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.tables import read_table

log = logging.getLogger(__name__)


def _scored_pools(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    by: Sequence[str] = expected_loss.DETAIL_GRAIN,
) -> DataFrame:
    loans = read_loans(spark, data_dir, settings)
    benchmarks = benchmark.grade_risk_benchmark(loans, settings.policy)
    return expected_loss.score_pools(
        loans, benchmarks, read_scenarios(spark, data_dir, settings), by
    )


def portfolio_priors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the portfolio PD and LGD priors for grade benchmarks, with their historical inputs."""
    return benchmark.portfolio_priors(
        read_loans(spark, data_dir, settings), settings.policy
    )


def grade_risk_benchmark(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate PD and LGD by grade from matured loans, smoothed toward the portfolio priors."""
    return benchmark.grade_risk_benchmark(
        read_loans(spark, data_dir, settings), settings.policy
    )


def score_open_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute PD, LGD and expected loss for every open, graded loan under each scenario."""
    loans = read_loans(spark, data_dir, settings)
    lookup = expected_loss.benchmark_lookup(
        benchmark.grade_risk_benchmark(loans, settings.policy)
    )
    scenarios = read_scenarios(spark, data_dir, settings)
    return expected_loss.score_open_loans(loans, lookup, scenarios).select(
        "source_pos",
        "scenario_key",
        "grade",
        "loan_status",
        "exposure_at_default",
        "scenario_pd",
        "scenario_lgd",
        "expected_loss",
    )


def expected_loss_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute expected loss by scenario, vintage, grade and status."""
    return expected_loss.expected_loss_scenarios(
        _scored_pools(spark, data_dir, settings)
    )


def expected_loss_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute expected loss under each scenario and its change from the baseline."""
    return expected_loss.expected_loss_summary(
        _scored_pools(spark, data_dir, settings, by=())
    )


def scenario_statements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Format each scenario's expected loss as currency and percentages for the credit review."""
    return statements.scenario_statements(
        expected_loss_summary(spark, data_dir, settings)
    )


def expected_loss_contribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute contributions to each scenario's expected loss by grade, status and vintage."""
    return expected_loss.expected_loss_contribution(
        _scored_pools(spark, data_dir, settings)
    )


def high_risk_open_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the concentration of grade E to G exposure and expected loss by state."""
    pools = _scored_pools(spark, data_dir, settings, by=["state"])
    return expected_loss.high_risk_open_exposure(pools)


def reverse_stress_multiplier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the PD multiplier at which each state reaches a given loss capacity."""
    loans = read_loans(spark, data_dir, settings)
    benchmarks = benchmark.grade_risk_benchmark(loans, settings.policy)
    return expected_loss.reverse_stress_multiplier(loans, benchmarks)


def remaining_life_pd(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the remaining-life probability of default by grade, term and loan age."""
    return seasoning.remaining_life_pd(read_loans(spark, data_dir, settings))


def remaining_life_expected_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute expected loss using each loan's remaining-life PD instead of its lifetime PD."""
    loans = read_loans(spark, data_dir, settings)
    scenarios = read_scenarios(spark, data_dir, settings)
    return seasoning.remaining_life_expected_loss(loans, scenarios, settings.policy)


def saved_scenario_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute expected loss for each saved what-if scenario over the open loans in its scope."""
    loans = read_loans(spark, data_dir, settings)
    scopes = what_if.scope_lookup(
        loans, benchmark.grade_risk_benchmark(loans, settings.policy)
    )
    scenarios = what_if.saved_scenarios(
        read_table(spark, data_dir, "scenario_requests")
    )
    return what_if.evaluate_scenarios(scenarios, scopes, "scenario_id")


def policy_loss_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute benchmarks and stressed expected loss under each alternative policy."""
    policies = read_table(spark, data_dir, "risk_policies")
    for policy_key, violations in sensitivity.invalid_policies(
        policies
    ).toLocalIterator():
        log.warning(
            "policy %s breaks these rules: %s", policy_key, "; ".join(violations)
        )
    loans = read_loans(spark, data_dir, settings)
    scenarios = read_scenarios(spark, data_dir, settings)
    return sensitivity.policy_loss_sensitivity(loans, policies, scenarios).drop(
        "broken_rules"
    )
