"""Loan-level views and data quality profiles of the extract."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.functions.bands import BANDS
from loanbook.operators import fact, populations, quality, sketches
from loanbook.plans.inputs import read_loans, read_records
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import make_scratch_folder
from loanbook.warehouse.build import write_fact_table


def fact_loan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write and return the typed, classified fact table used by all marts, one row per record."""
    records = read_records(spark, data_dir)
    return write_fact_table(
        records, make_scratch_folder(spark, "fact"), settings.policy
    )


def loan_loss_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each loan's unpaid principal, recovery, net credit loss and net cash return."""
    return read_loans(spark, data_dir, settings).select(
        "source_pos", *fact.WATERFALL_COLUMNS
    )


def loan_bands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each loan's interest rate, debt-to-income, income and size bands."""
    return read_loans(spark, data_dir, settings).select("source_pos", *BANDS)


def loan_populations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the records in each reporting population, to trace published rates to source rows."""
    return populations.loan_populations(read_loans(spark, data_dir, settings))


def data_quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count valid rows, reconciled rows and rows in each reporting population."""
    return quality.data_quality_summary(read_loans(spark, data_dir, settings))


def column_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values and values nulled by lenient parsing in each column."""
    return quality.column_parse_profile(read_table(spark, data_dir, "raw_loans"))


def observation_month_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer the extract's observation month and report records inconsistent with it."""
    return quality.observation_month_audit(
        read_loans(spark, data_dir, settings), settings.policy
    )


def approx_loan_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate percentiles of banded measures by state, to review band boundaries."""
    return sketches.approx_loan_quantiles(read_loans(spark, data_dir, settings))
