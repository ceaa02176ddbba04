"""Ingest delivered files and feed updates into tables, quarantining invalid input."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators.feed import validate_updates
from loanbook.operators.joins import broadcast_if_small
from loanbook.operators.ordering import running_totals
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.sources.deliveries import Deliveries, select_records, select_file_results
from loanbook.storage.store import Store


class RawLoanTable:
    """Raw string records from delivered files, with a manifest mapping each file to its load."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._store = Store(spark, folder)

    def ingest(self, deliveries: Deliveries, keep_others: bool = True) -> None:
        """Load only valid files that are new or changed, so reruns are idempotent.

        A changed file replaces its previous records. If ``keep_others`` is false, previously
        loaded files that are not in ``deliveries`` are removed from the table.
        """
        with self._store.new_version() as version:
            load_id = F.lit(version.number).alias("load")
            loaded_files = (
                None
                if self._store.is_empty()
                else self._register().filter("error IS NULL")
            )
            entries = version.write(
                "entries", deliveries.entries(loaded_files).select("*", load_id)
            )
            manifest = select_file_results(entries).select("*", load_id)
            if loaded_files is not None:
                manifest = self._with_earlier_loads(manifest, loaded_files, keep_others)
            version.write("files", manifest)

    def _register(self) -> DataFrame:
        return self._store.latest().read("files")

    def _with_earlier_loads(
        self, delivered_files: DataFrame, loaded_files: DataFrame, keep_others: bool
    ) -> DataFrame:
        """Merge with the previous manifest, preserving the load ID of unchanged files."""
        previous_loads = loaded_files.select(
            "file_path", "sha256", F.col("load").alias("earlier_load")
        )
        manifest = (
            delivered_files.join(previous_loads, ["file_path", "sha256"], "left")
            .withColumn("load", F.coalesce("earlier_load", "load"))
            .drop("earlier_load")
        )
        if not keep_others:
            return manifest
        return manifest.unionByName(
            self._register().join(delivered_files, "file_path", "left_anti")
        )

    def records(self) -> DataFrame:
        """Return the current records: ``file_path``, ``record_number`` and the loan columns."""
        records = select_records(self._store.read("entries"))
        if len(self._store.versions()) > 1:
            current_loads = broadcast_if_small(
                self._register().select("file_path", "load")
            )
            records = records.join(current_loads, current_loads.columns, "left_semi")
        return records.drop("load")

    def rejected(self) -> DataFrame:
        """Return the rejected files with their ``missing_columns`` and ``error``."""
        rejected_files = self._register().filter("error IS NOT NULL")
        return rejected_files.select("file_path", "missing_columns", "error")

    def as_extract(self) -> DataFrame:
        """Return all records with a global ``source_row_number``, assigned in file path order."""
        records = self.records()
        record_counts = records.groupBy("file_path").count()
        offsets = running_totals(
            record_counts, ["file_path"], {"records": "count"}
        ).select(
            "file_path",
            (F.col("running_records") - F.col("count")).alias("earlier_records"),
        )
        row_number = F.col("earlier_records") + F.col("record_number")
        with_offsets = records.join(broadcast_if_small(offsets), "file_path")
        return with_offsets.withColumn("source_row_number", row_number).drop(
            "earlier_records"
        )


class ScreenedFeed(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def quarantine_updates(
    updates: DataFrame, folder: str, policy: Policy = STANDARD_POLICY
) -> ScreenedFeed:
    """Write each distinct update, unchanged, to the ``accepted`` or ``quarantine`` table.

    Both tables are partitions of a single write, so the feed is read only once.
    """
    spark = updates.sparkSession
    status = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantine")
    validated = validate_updates(updates, policy).withColumn("verdict", status)
    with Store(spark, folder).new_version() as version:
        validated.write.partitionBy("verdict").parquet(version.path("updates"))
    stored = spark.read.schema(validated.schema).parquet(version.path("updates"))
    return ScreenedFeed(
        accepted=stored.filter("verdict = 'accepted'").drop(
            "verdict", "loan_id", "reasons"
        ),
        quarantined=stored.filter("verdict = 'quarantine'").drop("verdict"),
    )
