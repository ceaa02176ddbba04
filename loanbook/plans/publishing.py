"""Queries that build the warehouse, publish its outputs and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.plans.inputs import read_loans, read_records, read_scenarios
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.deliveries import TableDeliveries
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import make_scratch_folder
from loanbook.warehouse.build import run_headline_build, run_trial_build
from loanbook.warehouse.extracts import reconcile_extracts
from loanbook.warehouse.headlines import headlines
from loanbook.warehouse.release import Release, release, release_from_files


def _run_release(
    spark: SparkSession, data_dir: str, settings: Settings, *outputs: str
) -> Release:
    return release(
        read_records(spark, data_dir),
        make_scratch_folder(spark, "release"),
        settings.policy,
        scenarios=read_scenarios(spark, data_dir, settings),
        outputs=outputs,
    )


def build_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build all fourteen tables and the CSV extracts, and return their row counts."""
    return _run_release(spark, data_dir, settings, "extracts").inventory()


def reconciliation_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile a build's stored marts against its fact table using six control totals."""
    records = read_records(spark, data_dir)
    scenarios = read_scenarios(spark, data_dir, settings)
    return run_trial_build(
        records, make_scratch_folder(spark, "trial"), settings.policy, scenarios
    )


def export_mart_extracts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the CSV extracts and return their rows, or no rows if a check fails."""
    return (
        _run_release(spark, data_dir, settings, "extracts")
        .rows("extracts")
        .drop("values")
    )


def extract_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each published breakdown against the loan records and report its exclusions."""
    extracts = _run_release(spark, data_dir, settings, "extracts").rows("extracts")
    return reconcile_extracts(extracts, read_loans(spark, data_dir, settings))


def dashboard_bundle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the JSON bundle and return its rows; the result is empty unless all checks pass."""
    return _run_release(spark, data_dir, settings, "bundle").rows("bundle")


def executive_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the credit review and return each metric with the statement that reports it."""
    return _run_release(spark, data_dir, settings, "review").rows("review")


def dashboard_headlines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row of headline dashboard metrics from a build's marts."""
    records = read_records(spark, data_dir)
    scenarios = read_scenarios(spark, data_dir, settings)
    build_dir = make_scratch_folder(spark, "headlines")
    return headlines(run_headline_build(records, build_dir, settings.policy, scenarios))


def gated_build_from_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a release from source files and return its checks with flags for the outputs written."""
    result, _ = release_from_files(
        TableDeliveries(read_table(spark, data_dir, "source_files")),
        make_scratch_folder(spark, "release"),
        settings.policy,
        scenarios=read_scenarios(spark, data_dir, settings),
    )
    return result.build.mart("reconciliation_checks").withColumns(
        {
            f"{output}_written": F.lit(output in result.written)
            for output in ("extracts", "bundle")
        }
    )
