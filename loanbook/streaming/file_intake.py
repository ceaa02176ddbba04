"""Streaming ingestion of loan files, deduplicated by content hash regardless of file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.parsing import parse_number
from loanbook.operators.joins import broadcast_if_small, union_by_name
from loanbook.sources.deliveries import check_headers, sha256_digest, parse_loan_records
from loanbook.storage.store import Version
from loanbook.streaming.job import VersionedJob


def _first_path() -> Column:
    """Return an aggregate expression for the earliest delivered file path, ignoring null paths."""
    arrival_order = F.when(
        F.col("file_path").isNotNull(), F.struct("delivered_at", "file_path")
    )
    return F.min(arrival_order)["file_path"]


class FileIntake(VersionedJob):
    """Logs every delivery and appends the records of valid files with a new content hash."""

    source = "source_files"

    def write(self, batch: DataFrame, version: Version) -> None:
        delivery_log = check_headers(batch).select(
            sha256_digest().alias("sha256"),
            "file_path",
            "delivered_at",
            "valid",
            "missing_columns",
        )
        deliveries = version.write("deliveries", delivery_log)
        new_files = (
            deliveries.filter("valid")
            .groupBy("sha256")
            .agg(_first_path().alias("file_path"))
        )
        if not self.store.is_empty():
            loaded_files = self.store.read("loads").join(
                broadcast_if_small(new_files), "sha256", "left_semi"
            )
            new_files = new_files.join(loaded_files, "sha256", "left_anti")

        files_to_load = batch.join(broadcast_if_small(new_files), "file_path")
        records = version.write(
            "records", parse_loan_records(files_to_load, keep=["sha256"])
        )
        totals = alias_columns(
            loaded_records=F.count("*"), funded=F.sum(parse_number("funded_amnt"))
        )
        version.write("loads", records.groupBy("sha256").agg(*totals))

    def result(self) -> DataFrame:
        """Return one row per content hash, with its delivery count and load totals."""
        combined_df = union_by_name(
            [self.store.read("deliveries"), self.store.read("loads")]
        )
        return combined_df.groupBy("sha256").agg(
            *alias_columns(
                file_path=_first_path(),
                deliveries=F.count("file_path"),
                valid=F.bool_or("valid"),
                loaded_records=or_zero(F.sum("loaded_records")),
                funded_amount=or_zero(F.sum("funded")),
            )
        )

    def records(self) -> DataFrame:
        """Return the raw table of all loaded records, with fields as strings."""
        return self.store.read("records")

    def rejected(self) -> DataFrame:
        """Return the deliveries that failed header validation, with their ``missing_columns``."""
        return self.store.read("deliveries").filter(~F.col("valid")).drop("valid")
