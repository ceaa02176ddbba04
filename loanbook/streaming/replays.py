"""Streaming deduplication of replayed rows, regardless of how late they arrive.

``dropDuplicates`` would shuffle every copy of a frequently replayed row to one task. A streaming
aggregation keeps the same state, one entry per distinct row, but pre-aggregates before the shuffle.
There is no watermark, because a row must never be counted twice. Use the ``update`` output mode.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import LoanBookError
from loanbook.storage.files import read_text_file

_BATCH_TIME_COLUMN = "_batch_time"


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp, which Spark logs and reuses if the batch is retried."""
    return stream.withColumn(_BATCH_TIME_COLUMN, F.current_timestamp())


def require_later_batch_time(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> None:
    """Raise unless the batch timestamp is after the previous one, as deduplication requires."""

    def read_batch_timestamp(batch_number: int) -> int:
        _, metadata, *_ = read_text_file(
            spark, f"{checkpoint}/offsets/{batch_number}"
        ).splitlines()
        return json.loads(metadata)["batchTimestampMs"]

    if batch_id and read_batch_timestamp(batch_id) <= read_batch_timestamp(
        batch_id - 1
    ):
        raise LoanBookError(
            f"the clock did not advance before batch {batch_id}; "
            f"once it is right, remove {checkpoint}/offsets/{batch_id} and restart"
        )


def is_new_in_batch() -> Column:
    """Return an aggregate over batch timestamps that is true if the group is new in this batch."""
    return F.min(_BATCH_TIME_COLUMN) == F.max(_BATCH_TIME_COLUMN)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch. Drop wide columns first to limit state."""
    distinct_rows = (
        with_batch_time(stream)
        .groupBy(*stream.columns)
        .agg(is_new_in_batch().alias("_is_new"))
    )
    return distinct_rows.filter("_is_new").drop("_is_new")
