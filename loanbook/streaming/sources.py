"""Streaming sources for the input tables."""

import math
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import InvalidSource
from loanbook.functions.columns import or_zero
from loanbook.sources.tables import (
    TABLE_COLUMNS,
    read_parquet,
    read_table,
    table_path,
    table_schema,
)
from loanbook.storage import files
from loanbook.storage.task_files import resolve_path

REPLAY_BATCHES = 3


def watch_folder(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder, using the table's declared schema.

    A file with a missing column fails its batch, which succeeds on retry once the file is fixed.
    """
    if not files.is_folder(spark, folder):
        raise InvalidSource(f"{folder} is not a folder that new files can land in")
    if not spark.read.schema(table_schema(table)).parquet(folder).isEmpty():
        read_parquet(spark, folder, table)
    return _require_columns(_stream(spark, folder, table, files_per_batch), table)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` batches, regardless of its file count.

    A file cannot span batches, so a separate stream first copies the table into smaller files in
    ``staging_dir``. Its checkpoint tracks processed files, so later calls copy only new ones.
    """
    path = table_path(data_dir, table)
    staged_path = f"{staging_dir}/rows"
    partition_counts = (
        read_table(spark, data_dir, table).groupBy(F.spark_partition_id()).count()
    )
    max_partition_rows = partition_counts.agg(or_zero(F.max("count"))).first()[0]
    # The file stream source accepts a single file only as a glob pattern.
    source_path = path if files.is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    (
        _require_columns(_stream(spark, source_path, table, None), table)
        .writeStream.option("checkpointLocation", f"{staging_dir}/taken")
        .option("maxRecordsPerFile", math.ceil(max_partition_rows / num_batches))
        .trigger(availableNow=True)
        .start(staged_path, "parquet")
        .awaitTermination()
    )
    files.make_folder(spark, staged_path)
    staged_rows = spark.read.schema(table_schema(table)).parquet(staged_path)
    file_count = staged_rows.filter("_metadata.row_index = 0").count()
    return _stream(spark, staged_path, table, max(file_count // num_batches, 1))


def _stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(table_schema(table))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _require_columns(stream: DataFrame, table: str) -> DataFrame:
    """Validate each batch's Parquet footers, since Spark reads a missing column as nulls."""
    required_columns = list(TABLE_COLUMNS[table])

    def validate_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_uri in map(unquote, batch["file_path"].to_pylist()):
                filesystem, path = resolve_path(file_uri)
                partition_columns = [
                    part.partition("=")[0] for part in path.split("/") if "=" in part
                ]
                columns = [
                    *pq.read_schema(path, filesystem=filesystem).names,
                    *partition_columns,
                ]
                if missing := [
                    name for name in required_columns if name not in columns
                ]:
                    raise InvalidSource(f"{file_uri} lacks {', '.join(missing)}")
        return iter(())

    file_paths = stream.filter("_metadata.row_index = 0").select("_metadata.file_path")
    return stream.union(file_paths.mapInArrow(validate_schemas, stream.schema))
