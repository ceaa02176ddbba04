"""Validate loan files against the required columns and pinned checksums.

Validation is read-only. An invalid file never prevents the others from being checked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.parsing import is_blank
from loanbook.operators.joins import broadcast_if_small, union_by_name
from loanbook.schema import LOAN_COLUMNS, require_columns
from loanbook.sources import csv_syntax
from loanbook.sources.csv_records import MAX_RECORD_BYTES
from loanbook.sources.deliveries import check_headers, sha256_digest, file_error
from loanbook.sources.large_csv import CsvScan
from loanbook.sources.listing import (
    inspect_files,
    relative_to,
    scan_files,
    create_string_df,
)
from loanbook.sources.tables import TABLE_COLUMNS, is_table_path, read_parquet
from loanbook.storage import files as file_system
from loanbook.storage.scratch import materialize

_FILES_NAMED_IN_ERROR = 100


def validate_deliveries(
    files: DataFrame, manifest: DataFrame | None = None, deep: bool = True
) -> DataFrame:
    """Return one validation result per delivered file and per undelivered file in the manifest.

    Without ``deep``, only headers are checked, and ``row_count`` and ``sha256`` are null.
    """
    non_blank_records = F.filter(
        csv_syntax.split_records("file_bytes"),
        lambda record, index: (index > 0) & ~csv_syntax.is_blank_record(record),
    )
    metrics = {"file_size_bytes": F.octet_length("file_bytes")}
    if deep:
        metrics.update(row_count=F.size(non_blank_records), sha256=sha256_digest())
    checked_files = check_headers(files).withColumns(metrics)
    if manifest is None:
        return _to_validation_report(checked_files)
    missing_files = manifest.select("file_path").join(
        files.select("file_path"), "file_path", "left_anti"
    )
    return _to_validation_report(union_by_name([checked_files, missing_files]))


def validate_paths(
    spark: SparkSession,
    paths: Sequence[str],
    deep: bool = False,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Like :func:`validate_deliveries`, but for paths to directories or files of any size.

    Without ``deep``, only the first record of each file is read. A file whose records cannot be
    read has a null ``row_count``, with the reason in ``error``.
    """
    existing_paths = [path for path in paths if file_system.exists(spark, path)]
    missing_files = create_string_df(
        spark, "file_path", [path for path in paths if path not in existing_paths]
    )
    checked_files = inspect_files(spark, existing_paths, deep, max_record_bytes)
    if deep:
        scan = CsvScan(checked_files.filter("read_error IS NULL"), max_record_bytes)
        non_blank_records = scan.records().filter(~csv_syntax.is_blank_record("record"))
        row_counts = non_blank_records.groupBy("file_path").count()
        checked_files = scan.with_errors(checked_files).join(
            row_counts, "file_path", "left"
        )
        checked_files = checked_files.withColumn(
            "row_count", F.when(F.isnull("read_error"), or_zero("count"))
        )
    return _to_validation_report(union_by_name([checked_files, missing_files]))


def _to_validation_report(files: DataFrame) -> DataFrame:
    """Select the report columns. An input row with only a path represents a missing file."""
    exists = F.col("header").isNotNull()
    column_count = F.array_size("header")

    def column_or_null(name: str) -> Column:
        return F.col(name) if name in files.columns else F.lit(None)

    return files.select(
        "file_path",
        *alias_columns(
            file_exists=exists,
            valid=F.col("valid").eqNullSafe(True),
            file_size_bytes=F.col("file_size_bytes").cast("long"),
            column_count=column_count,
            required_column_count=F.lit(len(LOAN_COLUMNS)),
            missing_columns=F.coalesce("missing_columns", F.lit(sorted(LOAN_COLUMNS))),
            row_count=column_or_null("row_count").cast("long"),
            sha256=column_or_null("sha256").cast("string"),
            error=F.when(~exists, "the file does not exist").otherwise(file_error()),
        ),
    )


def as_json(results: DataFrame) -> DataFrame:
    """Serialize each row as a JSON object, including null fields."""
    return results.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("json")
    )


def verify_checksums(digests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return a ``verdict`` per delivered or manifest-listed file, with ``copy_of`` for duplicates.

    ``digests`` must have ``file_path``, ``delivered_at`` and ``sha256``. It is evaluated only once.
    """
    digests = materialize(digests.select("file_path", "delivered_at", "sha256"))
    first_path = F.min_by("file_path", F.struct("delivered_at", "file_path"))
    originals = (
        digests.groupBy("sha256")
        .agg(*alias_columns(original=first_path, deliveries=F.count("*")))
        .filter(F.col("deliveries") > 1)
    )
    manifest_entries = manifest.select(
        "file_path", "pinned_sha256", F.lit(True).alias("is_listed")
    )
    status = (
        F.when(F.col("sha256").isNull(), "missing")
        .when(F.col("is_listed").isNull(), "unlisted")
        .when(is_blank("pinned_sha256"), "unpinned")
        .when(F.lower(F.trim("pinned_sha256")) == F.col("sha256"), "match")
        .otherwise("mismatch")
    )
    copy_of = F.when(F.col("original") != F.col("file_path"), F.col("original"))
    return (
        digests.join(broadcast_if_small(originals), "sha256", "left")
        .join(manifest_entries, "file_path", "full")
        .select("file_path", *alias_columns(verdict=status, copy_of=copy_of))
    )


def verify_folder(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Run :func:`verify_checksums` on files of any size, keyed by path relative to ``folder``."""
    digests = inspect_files(spark, [folder], with_digest=True)
    relative_path = relative_to(spark, folder, F.col("file_path"))
    return verify_checksums(digests.withColumn("file_path", relative_path), manifest)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_path`` and ``pinned_sha256`` from a Parquet table or a CSV file with a header."""
    if is_table_path(path):
        return read_parquet(spark, path, "source_manifest")
    manifest = scan_files(spark, [path], "csv", header="true", escape='"')
    require_columns(manifest.columns, TABLE_COLUMNS["source_manifest"])
    return manifest


def require_valid(results: DataFrame) -> None:
    """Raise ``InvalidSource`` listing the affected files if any validation result has an error."""
    _raise_on_invalid_files(
        results.filter(F.col("error").isNotNull()), "invalid source files"
    )


def require_matching_checksums(results: DataFrame) -> None:
    """Raise ``InvalidSource`` listing the affected files if any pinned checksum does not match."""
    _raise_on_invalid_files(
        results.filter(F.col("verdict") == "mismatch"), "checksum mismatch"
    )


def _raise_on_invalid_files(invalid_files: DataFrame, message: str) -> None:
    sample_rows = (
        invalid_files.select("file_path")
        .orderBy("file_path")
        .take(_FILES_NAMED_IN_ERROR)
    )
    if sample_rows:
        paths = ", ".join(row.file_path for row in sample_rows)
        count = invalid_files.count()
        suffix = f", and {count - len(sample_rows)} more; the results list every file"
        raise InvalidSource(
            f"{message} ({count} in all): {paths}{suffix * (count > len(sample_rows))}"
        )
