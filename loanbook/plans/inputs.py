"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.fact import classify_loans
from loanbook.operators.scenarios import scenarios_from_table
from loanbook.operators.versions import union_versions
from loanbook.policy import Scenario
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.tables import read_extract_table, read_table, table_path


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract as string columns, for jobs that write the fact table."""
    return read_extract_table(spark, table_path(data_dir, "raw_loans"))


def read_loans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the extract and return parsed, classified loan records."""
    records = read_table(spark, data_dir, "raw_loans")
    return classify_loans(records, settings.policy, keep=["source_pos"])


def read_scenarios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> tuple[Scenario, ...]:
    """Return the configured scenarios, falling back to the ``stress_scenarios`` table."""
    if settings.lists_scenarios:
        return settings.scenarios
    return scenarios_from_table(read_table(spark, data_dir, "stress_scenarios"))


def read_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the union of all loan versions from the extract and the servicing feed."""
    extract = read_table(spark, data_dir, "raw_loans")
    return union_versions(
        extract, read_table(spark, data_dir, "loan_updates"), settings.policy
    )
