"""Queries on the servicing feed and its effect on the loan book."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import bridge, migration, sketches, versions
from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.fact import classify_loans
from loanbook.plans.inputs import read_loans, read_scenarios, read_versions
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import make_scratch_folder
from loanbook.warehouse.intake import quarantine_updates


def quarantine_loan_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the updates quarantined by row-level validation, with all failure reasons."""
    updates = read_table(spark, data_dir, "loan_updates")
    result = quarantine_updates(
        updates, make_scratch_folder(spark, "screened-feed"), settings.policy
    )
    return result.quarantined.select("update_id", "loan_id", "reasons", "deliveries")


def open_book_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute open exposure and delinquency by grade as of the first of each month."""
    return migration.open_book_by_month(
        read_versions(spark, data_dir, settings), settings.policy
    )


def status_roll_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly status transition rates for open loans, by count and by exposure."""
    transitions = migration.monthly_transitions(
        read_versions(spark, data_dir, settings), settings.policy
    )
    return migration.status_roll_rates(transitions)


def roll_rate_lifetime_charge_off(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate lifetime charge-off probability by status, assuming constant roll rates."""
    transitions = migration.monthly_transitions(
        read_versions(spark, data_dir, settings), settings.policy
    )
    return migration.roll_rate_lifetime_charge_off(transitions, settings.policy)


def book_version_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the loans added or updated since the extract, with their changed columns."""
    return versions.book_version_diff(
        read_versions(spark, data_dir, settings), settings.policy
    )


def expected_loss_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the change in expected loss since the extract by type of loan movement."""
    return bridge.expected_loss_bridge(
        read_versions(spark, data_dir, settings),
        grade_risk_benchmark(read_loans(spark, data_dir, settings), settings.policy),
        read_scenarios(spark, data_dir, settings),
    )


def grade_migration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each grade's share of loans unchanged, regraded or exited since the extract."""
    return bridge.grade_migration(
        read_versions(spark, data_dir, settings), settings.policy
    )


def approx_distinct_updated_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the approximate distinct count of updated loans by month and state."""
    updates = read_table(spark, data_dir, "loan_updates")
    updates = classify_loans(updates, settings.policy, keep=["as_of_date"])
    return sketches.approx_distinct_updated_loans(updates)
