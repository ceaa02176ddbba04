"""Streaming jobs for what-if requests. Invalid requests are recorded without failing the stream."""

from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.fact import classify_loans
from loanbook.operators.joins import broadcast_if_small
from loanbook.operators.what_if import (
    evaluate_requests,
    to_revision_summaries,
    current_revisions,
    merge_revisions,
    rejection_reason,
    scope_totals,
)
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.sources.tables import read_table
from loanbook.storage.keyed import KeyedTable
from loanbook.storage.store import Store, Version
from loanbook.streaming.job import VersionedJob, pin_policy
from loanbook.streaming.replays import deduplicate_stream


class SavedScenarios(VersionedJob):
    """Upsert the latest valid revision of each saved scenario and record rejected requests."""

    source = "scenario_requests"
    output_mode = "update"

    @cached_property
    def scenarios(self) -> KeyedTable:
        return KeyedTable(self.store, "scenarios", key="scenario_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream)

    def write(self, batch: DataFrame, version: Version) -> None:
        rejected = batch.withColumn("reason", rejection_reason()).dropna(
            subset="reason"
        )
        version.write("rejected", rejected.hint("rebalance"))
        summaries = to_revision_summaries(batch)
        if not self.store.is_empty():
            summaries = summaries.unionByName(self.scenarios.rows_of(batch))
        self.scenarios.upsert(version, merge_revisions(summaries))

    def result(self) -> DataFrame:
        return current_revisions(self.scenarios.read())

    def rejected(self) -> DataFrame:
        """Return the distinct invalid requests as submitted, with their rejection ``reason``."""
        return self.store.read("rejected")


class ScenarioPricing(VersionedJob):
    """Evaluate each request once against static ``scope_totals`` of the open book."""

    source = "scenario_requests"
    output_mode = "update"
    caches_batch = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scopes: DataFrame,
        policy: Policy = STANDARD_POLICY,
    ) -> None:
        super().__init__(spark, folder, policy)
        self._scopes = broadcast_if_small(scopes)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        policy: Policy = STANDARD_POLICY,
    ) -> Self:
        """Create the job, persisting scope totals once so restarts do not reread the extract."""

        def compute_scope_totals() -> DataFrame:
            loans = classify_loans(read_table(spark, data_dir, "raw_loans"), policy)
            return scope_totals(loans, grade_risk_benchmark(loans, policy))

        pin_policy(spark, folder, policy)
        scopes = Store(spark, f"{folder}/inputs").write_once(
            "scopes", compute_scope_totals
        )
        return cls(spark, folder, scopes, policy)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.drop("submitted_at", "scenario_name"))

    def write(self, batch: DataFrame, version: Version) -> None:
        version.write("answers", evaluate_requests(batch, self._scopes))

    def result(self) -> DataFrame:
        return self.store.read("answers")
