"""Base classes for streaming jobs: one output folder, one commit per batch, and safe restarts."""

import json
from abc import ABC, abstractmethod
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanbook.errors import InvalidSettings
from loanbook.operators.joins import union_by_name
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.schema import require_columns
from loanbook.session import default_settings
from loanbook.sources.tables import TABLE_COLUMNS
from loanbook.storage import files
from loanbook.storage.store import Store, Version
from loanbook.streaming.replays import require_later_batch_time
from loanbook.streaming.sources import replay_table

# State grows with the number of distinct rows, so keep it on disk and checkpoint only the changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def pin_run_setting(spark: SparkSession, folder: str, name: str, value: object) -> None:
    """Persist a setting on the first run, and raise if a later run uses a different value."""
    store = Store(spark, f"{folder}/pinned/{name.replace(' ', '_')}")
    value_json = json.dumps(value)
    if store.is_empty():
        with store.new_version() as version:
            files.write_text_file(spark, version.path("value.json"), value_json)
    elif json.loads(
        files.read_text_file(spark, store.latest().path("value.json"))
    ) != json.loads(value_json):
        raise InvalidSettings(
            f"{folder} was started under another {name}; use a new folder"
        )


def pin_policy(spark: SparkSession, folder: str, policy: Policy) -> None:
    pin_run_setting(spark, folder, "policy", policy.to_mapping())


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one folder.

    It resumes from the checkpoint when restarted with the same folder, source and policy.
    """

    source: ClassVar[str]

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = STANDARD_POLICY
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.policy = policy
        self.checkpoint = f"{folder}/_checkpoint"

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        folder: str,
        policy: Policy = STANDARD_POLICY,
    ) -> Self:
        """Create the job, loading any static inputs from the tables in ``data_dir``."""
        return cls(spark, folder, policy)

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the stream writer, without a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval``; if omitted, process the available data and stop."""
        return self._start(stream, "arriving files", interval)

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def backfill(self, data_dir: str) -> DataFrame:
        """Process the entire source table in several batches and return the result."""
        # State is stored per shuffle partition, and Spark cannot coalesce small state partitions.
        parallelism = self.spark.sparkContext.defaultParallelism
        stream = replay_table(
            self.spark, data_dir, self.source, f"{self.checkpoint}/replay"
        )
        with default_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(parallelism)}
        ):
            self._start(stream, "backfill").awaitTermination()
        return self.result()

    def _start(
        self, stream: DataFrame, feed: str, interval: str | None = None
    ) -> StreamingQuery:
        require_columns(stream.columns, TABLE_COLUMNS[self.source])
        pin_policy(self.spark, self.folder, self.policy)
        # A new checkpoint would restart batch IDs at 0, and those batches would be skipped as
        # already committed. Tie the output to one checkpoint using a unique ID stored inside it.
        id_path = f"{self.checkpoint}/name"
        if not files.exists(self.spark, id_path):
            files.write_text_file(self.spark, id_path, files.unique_name("checkpoint"))
        checkpoint_id = files.read_text_file(self.spark, id_path)
        pin_run_setting(
            self.spark, self.folder, "checkpoint or feed", [checkpoint_id, feed]
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).option("checkpointLocation", self.checkpoint)
        with default_settings(self.spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start()


class VersionedJob(StreamJob):
    """A streaming job that atomically commits each batch's tables as one store version.

    Spark retries the last batch after a failure. If already committed, it is skipped; otherwise
    the failed attempt left nothing visible to readers. Version 0 is reserved for an initial load.
    """

    output_mode: ClassVar[str] = "append"
    # Caching is unnecessary if ``write`` reads the batch only once, or it is a plain file scan.
    caches_batch: ClassVar[bool] = True

    def __init__(
        self, spark: SparkSession, folder: str, policy: Policy = STANDARD_POLICY
    ) -> None:
        super().__init__(spark, folder, policy)
        self.store = Store(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply streaming transformations, which may be stateful, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, version: Version) -> None:
        """Write the changes from one prepared batch to ``version``."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        stream_writer = self.prepare(stream).writeStream.outputMode(self.output_mode)
        return stream_writer.foreachBatch(self.commit_batch)

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.store.has(batch_id + 1):
            # Already committed, but the batch must still be evaluated for Spark to save its state.
            batch.write.format("noop").mode("append").save()
            return
        if self.output_mode == "update":
            require_later_batch_time(self.spark, self.checkpoint, batch_id)
        if self.caches_batch:
            batch.persist()
        try:
            with self.store.new_version(batch_id + 1) as version:
                self.write(batch, version)
        finally:
            batch.unpersist()

    def with_previous(self, table: str, batch_totals: DataFrame) -> DataFrame:
        """Union a batch's subtotals with the totals from the latest version, if there is one."""
        if self.store.is_empty():
            return batch_totals
        return union_by_name([batch_totals, self.store.latest().read(table)])
