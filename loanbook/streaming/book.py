"""Loan-level tables initialized from the extract and updated from the servicing feed.

Each micro-batch reads and writes only the loans it contains. Records are applied in version order
rather than arrival order, so replays, late updates and batch boundaries do not affect the result.
"""

from abc import abstractmethod
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.parsing import is_blank
from loanbook.operators.versions import (
    HISTORY_FIELDS,
    VERSION_COLUMNS,
    deduplicate_extract,
    latest_versions,
    mark_period_starts,
    status_periods,
    typed_versions,
    update_versions,
    version_order,
)
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.schema import LOAN_COLUMNS
from loanbook.sources.tables import read_table
from loanbook.storage.concurrent import run_concurrently
from loanbook.storage.keyed import KeyedTable
from loanbook.storage.store import Version
from loanbook.streaming.job import VersionedJob, pin_policy


class BookJob(VersionedJob):
    """Base class for feed jobs that maintain a loan-level table initialized from the extract."""

    source = "loan_updates"

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        policy: Policy = STANDARD_POLICY,
    ) -> Self:
        return cls(spark, folder, policy).load(read_table(spark, data_dir, "raw_loans"))

    @cached_property
    def loans(self) -> KeyedTable:
        return KeyedTable(self.store, "loans", key="loan_id")

    def load(self, extract: DataFrame) -> Self:
        """Write the initial snapshot unless a previous run has already committed it."""
        pin_policy(self.spark, self.folder, self.policy)
        if self.store.is_empty():
            with self.store.new_version(0) as version:
                self.write_extract(extract, version)
        return self

    @abstractmethod
    def write_extract(self, extract: DataFrame, version: Version) -> None:
        """Write the initial state of the job's tables, before any updates are applied."""

    def superseding(self, versions: DataFrame, *stored_fields: str) -> DataFrame:
        """Return each loan's latest version if the loan is new or the stored version is older.

        The stored version is attached as the ``replaced`` struct. Only its version columns and
        ``stored_fields`` are read, which limits the columns scanned per batch.
        """
        replaced = F.struct(*VERSION_COLUMNS, *stored_fields).alias("replaced")
        stored_df = self.loans.rows_of(versions).select("loan_id", replaced)
        stored_order = F.struct(*[f"replaced.{name}" for name in VERSION_COLUMNS])
        joined_df = latest_versions(versions).join(stored_df, "loan_id", "left")
        return joined_df.filter(
            F.col("replaced").isNull() | (version_order() > stored_order)
        )


class CurrentLoans(BookJob):
    """Maintains the latest raw record for each loan. Records with a blank id are quarantined."""

    caches_batch = False

    def write_extract(self, extract: DataFrame, version: Version) -> None:
        loans = deduplicate_extract(extract, self.policy).drop("id")
        blank_id_records = extract.filter(is_blank("id")).select(
            "source_pos", *LOAN_COLUMNS
        )
        run_concurrently(
            self.spark,
            [
                lambda: self.loans.replace(
                    version, loans.withColumn("in_extract", F.lit(True))
                ),
                lambda: version.write("records_without_id", blank_id_records),
            ],
        )

    def write(self, batch: DataFrame, version: Version) -> None:
        version.write("updates_without_id", batch.filter(is_blank("id")))
        changes = self.superseding(update_versions(batch).drop("id"), "in_extract")
        in_extract = F.col("replaced.in_extract").eqNullSafe(True)
        self.loans.upsert(
            version, changes.withColumn("in_extract", in_extract).drop("replaced")
        )

    def result(self) -> DataFrame:
        is_update = F.col("is_update")
        change_type = F.when(~is_update, "unchanged").when(
            F.col("in_extract"), "updated"
        )
        return self.loans.read().select(
            "loan_id",
            "as_of_date",
            F.when(is_update, F.col("sequence")).alias("update_id"),
            change_type.otherwise("inserted").alias("change_type"),
            *[name for name in LOAN_COLUMNS if name != "id"],
        )

    def records_without_id(self) -> DataFrame:
        return self.store.versions()[0].read("records_without_id")

    def updates_without_id(self) -> DataFrame:
        return self.store.read(
            "updates_without_id", self.store.versions()[1:]
        ).distinct()


class StatusHistory(BookJob):
    """Maintains each loan's status and grade history as validity periods (SCD Type 2).

    The table stores the state for every reported day, not just the changes, because a late update
    can turn a previously unchanged day into the start of a period.
    """

    def write_extract(self, extract: DataFrame, version: Version) -> None:
        loans = typed_versions(
            deduplicate_extract(extract, self.policy), HISTORY_FIELDS
        )
        initial_period = {
            "valid_from": F.col("as_of_date"),
            "valid_to": F.lit(None).cast("date"),
        }
        self.loans.replace(version, loans.withColumns(initial_period))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return typed_versions(update_versions(stream), HISTORY_FIELDS)

    def write(self, batch: DataFrame, version: Version) -> None:
        stored_history = self.loans.rows_of(batch).select(batch.columns)
        self.loans.upsert(
            version, mark_period_starts(batch.unionByName(stored_history))
        )

    def result(self) -> DataFrame:
        return status_periods(self.loans.read())
