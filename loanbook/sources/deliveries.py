"""Parse delivered loan files using per-file headers. Files missing a loan column yield no records.

Every ``files`` argument has one row per file, with ``file_path`` and ``file_bytes`` columns.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.operators.joins import broadcast_if_small, union_by_name
from loanbook.sources import csv_syntax
from loanbook.sources.csv_records import MAX_RECORD_BYTES
from loanbook.sources.large_csv import CsvScan
from loanbook.sources.listing import inspect_files, relative_to
from loanbook.sources.tables import is_table_path, read_parquet
from loanbook.storage.files import is_folder

# When a file is repartitioned, its records stay together in runs of 2^10 consecutive rows.
_RUN_BITS = 10


def sha256_digest() -> Column:
    """Return the SHA-256 of a file's bytes as lowercase hex."""
    return F.sha2("file_bytes", 256)


def check_headers(files: DataFrame) -> DataFrame:
    """Add ``header``, ``missing_columns``, ``valid`` and a null ``read_error`` to each file."""
    checked_files = csv_syntax.check_header(
        files, csv_syntax.first_record("file_bytes")
    )
    return checked_files.withColumn("read_error", F.lit(None).cast("string"))


def file_error() -> Column:
    """Return the error message for a checked file, or null if the file is usable."""
    empty_error = F.when(F.size("header") == 0, "the file is empty")
    return F.coalesce(
        "read_error", empty_error.when(~F.col("valid"), "required columns are missing")
    )


def parse_loan_records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each valid file into string columns using its own header, numbering records from 1."""
    return file_entries(check_headers(files), F.col("valid"), keep).filter(
        "record_number > 0"
    )


def file_entries(
    checked_files: DataFrame,
    should_parse: Column,
    keep: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Return row 0 for every file and the records of ``should_parse`` files, in a single scan."""
    records = F.when(should_parse, csv_syntax.split_records("file_bytes"))
    record_number = F.coalesce("record_number", F.lit(0)).cast("long")
    entries = (
        checked_files.withColumn("positions", csv_syntax.column_positions("header"))
        .select("*", F.posexplode_outer(records).alias("record_number", "record"))
        .withColumns(
            {
                "record_number": record_number,
                "record": F.when(record_number > 0, F.col("record")),
            }
        )
    )
    if spread:
        entries = entries.repartition(
            "file_path", F.shiftright("record_number", _RUN_BITS)
        )
    return csv_syntax.parse_loan_columns(entries, "file_path", *keep, "record_number")


class Deliveries(ABC):
    """Storage-independent interface to a set of delivered files."""

    spark: SparkSession

    @abstractmethod
    def entries(self, loaded_files: DataFrame | None = None) -> DataFrame:
        """Like :func:`parse_loan_records`, plus a row numbered 0 with each file's ``verdict``.

        The ``verdict`` struct holds ``sha256``, ``missing_columns`` and, if rejected, ``error``.
        Files matching ``loaded_files`` on ``file_path`` and ``sha256`` are not parsed.
        """

    def describe(self) -> DataFrame:
        return select_file_results(self.entries())

    def records(self) -> DataFrame:
        return select_records(self.entries())


def select_file_results(entries: DataFrame) -> DataFrame:
    return entries.filter("record_number = 0").select("file_path", "verdict.*")


def select_records(entries: DataFrame) -> DataFrame:
    return entries.filter("record_number > 0").drop("verdict")


@dataclass
class TableDeliveries(Deliveries):
    """Files stored as table rows, which limits each file to 2 GB.

    Files are parsed in their existing partitions. If record counts are skewed toward a few files,
    set ``spread`` to balance the work across all tasks at the cost of a shuffle.
    """

    files: DataFrame
    spread: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def entries(self, loaded_files: DataFrame | None = None) -> DataFrame:
        checked_files = _mark_pending(
            check_headers(self.files).withColumn("sha256", sha256_digest()),
            loaded_files,
        )
        checked_files = checked_files.withColumn("verdict", _file_result())
        entries = file_entries(checked_files, F.col("is_due"), ["verdict"], self.spread)
        return entries.withColumn(
            "verdict", F.when(F.col("record_number") == 0, F.col("verdict"))
        )


@dataclass
class FolderDeliveries(Deliveries):
    """Files of any size under a directory, identified by relative path and read in blocks."""

    spark: SparkSession
    folder: str
    max_record_bytes: int = MAX_RECORD_BYTES

    def entries(self, loaded_files: DataFrame | None = None) -> DataFrame:
        checked_files = inspect_files(
            self.spark, [self.folder], True, self.max_record_bytes
        )
        checked_files = checked_files.withColumn(
            "file_path", relative_to(self.spark, self.folder, checked_files.location)
        )
        scan = CsvScan(
            _mark_pending(checked_files, loaded_files).filter("is_due"),
            self.max_record_bytes,
        )
        file_results = scan.with_errors(checked_files).select(
            "file_path",
            _file_result().alias("verdict"),
            F.lit(0).alias("record_number"),
        )
        records = csv_syntax.parse_loan_columns(
            scan.records(), "file_path", "record_number"
        )
        return union_by_name([file_results, records])


def _file_result() -> Column:
    return F.struct("sha256", "missing_columns", file_error().alias("error"))


def _mark_pending(
    checked_files: DataFrame, loaded_files: DataFrame | None
) -> DataFrame:
    if loaded_files is None:
        return checked_files.withColumn("is_due", F.col("valid"))
    loaded_keys = loaded_files.select(
        "file_path", "sha256", F.lit(True).alias("is_known")
    ).distinct()
    joined = checked_files.join(
        broadcast_if_small(loaded_keys), ["file_path", "sha256"], "left"
    )
    return joined.withColumn("is_due", F.col("valid") & F.col("is_known").isNull())


def read_deliveries(spark: SparkSession, path: str) -> Deliveries:
    """Read deliveries from a table if the path ends in ``.parquet``, otherwise from a directory."""
    if is_table_path(path):
        return TableDeliveries(read_parquet(spark, path, "source_files"))
    if not is_folder(spark, path):
        raise InvalidSource(f"{path} is not a folder of delivered files")
    return FolderDeliveries(spark, path)
