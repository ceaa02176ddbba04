"""Streaming jobs that process the extract incrementally as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanbook.operators.fact import classify_loans
from loanbook.operators.populations import is_matured, is_open, is_resolved
from loanbook.operators.vintages import vintage_performance
from loanbook.storage.store import Version
from loanbook.streaming.job import StreamJob, VersionedJob

_STORED_FIELDS = (
    "issue_date",
    "term_months",
    "interest_rate",
    "grade",
    "state",
    "loan_status",
    "funded_amount",
    "outstanding_principal",
    "net_credit_loss",
)


class LoanIngest(StreamJob):
    """Appends typed, classified records to a table using Spark's exactly-once file sink."""

    source = "raw_loans"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        population_flags = {
            "is_resolved": is_resolved(),
            "is_matured": is_matured(),
            "is_open": is_open(),
        }
        loans = classify_loans(stream, self.policy, keep=["source_pos"]).select(
            "source_pos",
            *_STORED_FIELDS,
            *[
                flag.eqNullSafe(True).alias(name)
                for name, flag in population_flags.items()
            ],
        )
        return loans.writeStream.format("parquet").option(
            "path", f"{self.folder}/loans"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/loans")


class VintageMonitor(VersionedJob):
    """Maintains the vintage mart as a streaming aggregation, with two state rows per year."""

    source = "raw_loans"
    output_mode = "complete"
    caches_batch = False

    def prepare(self, stream: DataFrame) -> DataFrame:
        return vintage_performance(classify_loans(stream, self.policy))

    def write(self, batch: DataFrame, version: Version) -> None:
        version.write("vintages", batch.repartition(1))

    def result(self) -> DataFrame:
        return self.store.latest().read("vintages")
