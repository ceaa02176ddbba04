"""Queries that validate and ingest loan source files."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.sources import deliveries, file_controls, validation
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import make_scratch_folder
from loanbook.warehouse.intake import RawLoanTable


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header check, record count and checksum of each expected or delivered file."""
    files = read_table(spark, data_dir, "source_files")
    manifest = read_table(spark, data_dir, "source_manifest")
    return validation.validate_deliveries(files, manifest).drop("error")


def verify_source_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify manifest checksums and flag missing, unexpected, modified or duplicate files."""
    checksums = read_table(spark, data_dir, "source_files").withColumn(
        "sha256", deliveries.sha256_digest()
    )
    return validation.verify_checksums(
        checksums, read_table(spark, data_dir, "source_manifest")
    )


def ingest_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid files into one raw table of string columns and return its records."""
    table = RawLoanTable(spark, make_scratch_folder(spark, "raw"))
    table.ingest(
        deliveries.TableDeliveries(read_table(spark, data_dir, "source_files"))
    )
    return table.records()


def source_file_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate IDs and cash reconciliation breaks per file before they block a build."""
    return file_controls.source_file_controls(
        read_table(spark, data_dir, "source_files")
    )


def source_record_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that fail file controls, linking each duplicate to its first occurrence."""
    return file_controls.source_record_exceptions(
        read_table(spark, data_dir, "source_files")
    )
