"""Queries on historical loan performance: maturity bias, vintages and credit economics."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import (
    economics,
    maturity,
    raking,
    sampling,
    seasoning,
    sensitivity,
    vintages,
)
from loanbook.plans.inputs import read_loans
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import make_scratch_folder
from loanbook.warehouse.audit import write_audit_sample


def executive_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare default rates of resolved and fully matured loans to measure maturity bias."""
    return maturity.executive_summary(read_loans(spark, data_dir, settings))


def population_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the records remaining after the resolved and matured population filters."""
    return maturity.population_funnel(read_loans(spark, data_dir, settings))


def exposure_rate_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute maturity bias weighted by funded principal, in points and in relative terms."""
    return maturity.exposure_rate_shift(executive_summary(spark, data_dir, settings))


def maturity_cutoff_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the matured population and its default rate for each monthly cutoff since 2010."""
    return maturity.maturity_cutoff_sweep(read_loans(spark, data_dir, settings))


def policy_default_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute default rates under alternative default definitions and maturity cutoffs."""
    policies = read_table(spark, data_dir, "risk_policies")
    return sensitivity.policy_default_sensitivity(
        read_loans(spark, data_dir, settings), policies
    )


def vintage_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute default rates by issue year for the resolved and matured populations."""
    return vintages.vintage_performance(read_loans(spark, data_dir, settings))


def vintage_maturity_bias(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the maturity filter's effect on loan counts and default rates by issue year."""
    return maturity.vintage_maturity_bias(read_loans(spark, data_dir, settings))


def vintage_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the trend across comparable vintages and flag the largest deterioration."""
    return vintages.vintage_trend(vintage_performance(spark, data_dir, settings))


def vintage_grade_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute default, loss and pricing rates by vintage and grade, with subtotals."""
    return vintages.vintage_grade_matrix(read_loans(spark, data_dir, settings))


def vintage_loss_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute cumulative charge-offs and losses by loan age to make vintages comparable."""
    return seasoning.vintage_loss_curves(read_loans(spark, data_dir, settings))


def credit_economics_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare interest income with credit losses on matured loans."""
    return economics.credit_economics_summary(read_loans(spark, data_dir, settings))


def cohort_cash_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute annualized yield by vintage, grade and term, assuming level cash flows."""
    return economics.cohort_cash_yield(read_loans(spark, data_dir, settings))


def raked_default_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the matured default rate, reweighted to match the open book's mix."""
    return raking.raked_default_rate(read_loans(spark, data_dir, settings))


def sampled_default_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write a reproducible audit sample and use it to estimate default rates by grade."""
    loans = read_loans(spark, data_dir, settings)
    sample = write_audit_sample(loans, make_scratch_folder(spark, "audit"))
    return sampling.sampled_default_rates(sample)


def bootstrap_grade_uncertainty(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute default and loss rates by grade, with bootstrap standard errors."""
    return sampling.bootstrap_grade_uncertainty(read_loans(spark, data_dir, settings))
