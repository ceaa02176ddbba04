"""DataFrame helpers shared by the corpus-wide operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.arrays import count_occurrences
from loanbook.llm.texts import split_batches, utf8
from loanbook.operators.joins import broadcast_if_small
from loanbook.session import default_settings
from loanbook.storage.files import make_temporary_folder, passing_folder
from loanbook.storage.scratch import get_checkpoint_folder

# The composite key that identifies and orders documents; see ``with_document_key``.
DOC_KEY = ["id", "variant"]
DOC_KEY_SCHEMA = "id long, variant long"
NULL_ID = 2**63 - 1

_SIGNATURE_COMBINE_ROWS = 1 << 20
# Defaults for jobs that materialize a result; explicit session settings take precedence.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
# Rows may be megabytes long, so row groups are kept small and their size is checked often.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}
_STEP_FOLDER: ContextVar[str | None] = ContextVar("step_folder", default=None)


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``id``, ``variant``, ``text`` (bytes) and the input ``row`` as a struct.

    Rows with the same id and text are one document. For duplicate ids, ``variant`` is a hash that
    distinguishes and orders the texts; for unique ids it is 0, which adds almost no shuffle
    overhead. A null id is treated as the largest id, and null text as empty.
    """
    normalized_df = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("id"),
        utf8().alias("text"),
        F.struct("*").alias("row"),
    )
    duplicate_ids_df = normalized_df.groupBy("id").count().filter(F.col("count") > 1)
    duplicate_ids_df = broadcast_if_small(_repartition_per_core(duplicate_ids_df))
    variant = F.when(F.col("count").isNull(), 0).otherwise(
        F.xxhash64("text").bitwiseOR(1)
    )
    return (
        normalized_df.join(duplicate_ids_df, "id", "left")
        .withColumn("variant", variant)
        .drop("count")
    )


def distinct_documents(rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`with_document_key` rows. Only rows with a duplicate id are shuffled."""
    return rows.filter("variant = 0").union(
        rows.filter("variant != 0").dropDuplicates(DOC_KEY)
    )


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a large intermediate result to shared storage and read it back.

    This truncates the lineage, so upstream shuffle files are no longer needed and are cleaned up.
    """
    return _materialize_to_folder(rows, _create_temp_folder(rows.sparkSession, label))


def _create_temp_folder(spark: SparkSession, label: str) -> str:
    return make_temporary_folder(
        spark, _STEP_FOLDER.get() or get_checkpoint_folder(spark), label
    )


@contextmanager
def step(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete intermediate results stored within the context on exit.

    Yields a function that materializes the one result that should outlive the context.
    """
    save_result = partial(
        _materialize_to_folder, folder=_create_temp_folder(spark, label)
    )
    with passing_folder(spark, get_checkpoint_folder(spark), "step") as folder:
        token = _STEP_FOLDER.set(folder)
        try:
            yield save_result
        finally:
            _STEP_FOLDER.reset(token)


def store_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a small result with :func:`store`, writing one file per core, not per task."""
    return store(_repartition_per_core(rows), label)


def _repartition_per_core(rows: DataFrame) -> DataFrame:
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def stored_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a result like :func:`store`, deleting its files when the context exits."""
    spark = rows.sparkSession
    with passing_folder(spark, get_checkpoint_folder(spark), label) as folder:
        yield _materialize_to_folder(rows, folder)


def _materialize_to_folder(rows: DataFrame, folder: str) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with default_settings(spark, _STEP_SPARK_CONF):
        rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def join_group_aggregates(
    rows: DataFrame, aggregates_df: DataFrame, join_key: str
) -> DataFrame:
    """Join rows to their group aggregates, allowing Spark to split skewed partitions.

    The aggregates are materialized first, because Spark skips skew join optimization when the final
    aggregation runs in the same stage as the join.
    """
    return rows.join(store_small(aggregates_df, join_key), join_key)


def pad_shards(df: DataFrame, n_shards: int) -> DataFrame:
    """Add a row of empty binary values for each ``shard``, so empty shards are still processed."""
    empty_cols = {name: F.lit(b"") for name, dtype in df.dtypes if dtype == "binary"}
    padding_df = (
        df.sparkSession.range(n_shards, numPartitions=1)
        .toDF("shard")
        .withColumns(empty_cols)
    )
    return df.unionByName(padding_df, allowMissingColumns=True)


def group_by_shard(df: DataFrame, n_shards: int) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin, as hashing would cause skew."""
    n_partitions = min(
        n_shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sharded_df = df.withColumn("shard", F.col("shard").cast("int"))
    return sharded_df.repartitionById(n_partitions, "shard").groupBy("shard")


def find_duplicate_signatures(
    texts_df: DataFrame,
    compute_signatures: Callable[[pa.Array], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Return the records whose ``signature`` occurs more than once, using a single shuffle.

    ``texts_df`` comes from :func:`with_document_key`. For a batch of texts, ``compute_signatures``
    returns each record's ``text`` index, its ``signature``, the columns in ``schema``, and a
    ``shared`` flag for records that repeat within themselves.

    Each task leaves one record per signature unsalted, to be matched across tasks. The rest are
    already known to be duplicates and are salted, which keeps groups small even for hot keys.
    """

    def generate_salted_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_batches(batches):
            signature_cols = dict(compute_signatures(batch["text"]))
            keys = batch.select(DOC_KEY).take(signature_cols.pop("text"))
            pending.append(
                pa.record_batch({**dict(zip(DOC_KEY, keys.columns)), **signature_cols})
            )
            if sum(map(len, pending)) >= _SIGNATURE_COMBINE_ROWS:
                yield _add_salt(pa.concat_batches(pending))
                pending = []
        if pending:
            yield _add_salt(pa.concat_batches(pending))

    salted_df = texts_df.mapInArrow(
        generate_salted_batches,
        f"{DOC_KEY_SCHEMA}, signature long, {schema}, shared boolean, salt short",
    )
    group_size = F.count("*").over(Window.partitionBy("signature", "salt"))
    flagged_df = salted_df.withColumn("shared", F.col("shared") | (group_size > 1))
    return flagged_df.filter("shared").drop("shared", "salt")


def _add_salt(batch: pa.RecordBatch) -> pa.RecordBatch:
    counts, is_first = count_occurrences(batch["signature"].to_numpy())
    is_duplicate = np.array(batch["shared"]) | (counts > 1)
    salt = np.where(is_first, 0, 1 + np.arange(len(batch)) % 32_000).astype(np.int16)
    return (
        batch.drop_columns("shared")
        .append_column("shared", is_duplicate)
        .append_column("salt", salt)
    )
