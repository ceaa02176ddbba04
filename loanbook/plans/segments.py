"""Queries on risk concentration across segments of matured loans."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.models import odds_ratios
from loanbook.operators import economics, segment_risk
from loanbook.plans.inputs import read_loans
from loanbook.settings import DEFAULT_SETTINGS, Settings


def segment_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute default risk and concentration across nine loan and borrower dimensions."""
    return segment_risk.segment_performance(read_loans(spark, data_dir, settings))


def segment_economics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate interest, recoveries, losses and returns by grade, term and purpose."""
    return economics.segment_economics(read_loans(spark, data_dir, settings))


def segment_drilldown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute default risk for every pair of the nine dimensions."""
    return segment_risk.segment_drilldown(read_loans(spark, data_dir, settings))


def segment_risk_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the lowest- and highest-risk segments of sufficient size in each main dimension."""
    loans = read_loans(spark, data_dir, settings)
    segments = segment_risk.segment_performance(loans, segment_risk.COMPARED_SEGMENTS)
    return segment_risk.segment_risk_spread(segments)


def concentration_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify segments into quadrants by size and risk, and report their excess defaults."""
    return segment_risk.concentration_matrix(
        segment_performance(spark, data_dir, settings)
    )


def segment_confidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute confidence intervals for segment default rates and test against the portfolio rate."""
    return segment_risk.segment_confidence(
        segment_performance(spark, data_dir, settings)
    )


def tail_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the share of exposure in grades E to G with their share of defaults."""
    return segment_risk.tail_concentration(read_loans(spark, data_dir, settings))


def top_default_contributor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the loan purpose with the most defaults, along with its share of exposure."""
    purposes = segment_risk.segment_performance(
        read_loans(spark, data_dir, settings), ["purpose"]
    )
    return segment_risk.top_default_contributor(purposes)


def mix_adjusted_default_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute segment default rates adjusted for vintage and grade mix."""
    return segment_risk.mix_adjusted_default_rates(
        read_loans(spark, data_dir, settings)
    )


def adjusted_odds_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each segment's odds ratio of default, controlling for the other dimensions."""
    return odds_ratios.adjusted_odds_ratios(read_loans(spark, data_dir, settings))
