"""List and inspect the files under user-supplied paths.

Spark's file listing skips names starting with ``_`` or ``.`` and treats brackets as glob patterns.
Delivered files must never be skipped, so they are listed and opened by their literal paths.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanbook.errors import InvalidSource
from loanbook.sources import csv_syntax
from loanbook.sources.csv_records import MAX_RECORD_BYTES, open_lines
from loanbook.storage import files
from loanbook.storage.scratch import materialize
from loanbook.storage.task_files import resolve_path

# Success markers and checksum files that Hadoop writes alongside data files.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_FILE_SCHEMA = "location string, file_size_bytes long, delivered_at timestamp"


def scan_files(
    spark: SparkSession, paths: Sequence[str], source_format: str, **options: str
) -> DataFrame:
    """Read files and directories recursively with Spark, raising if a path does not exist."""
    require_paths(spark, paths)
    escaped_paths = [files.escape_glob(path) for path in paths]
    return spark.read.load(
        escaped_paths, source_format, recursiveFileLookup="true", **options
    )


def require_paths(spark: SparkSession, paths: Sequence[str]) -> None:
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise InvalidSource(f"no such source: {', '.join(missing_paths)}")


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    return spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))


def relative_to(spark: SparkSession, folder: str, path: Column) -> Column:
    """Convert a fully qualified path to a path relative to ``folder``."""
    return F.substr(path, F.lit(len(files.qualify_path(spark, folder).rstrip("/")) + 2))


def inspect_files(
    spark: SparkSession,
    paths: Sequence[str],
    with_digest: bool,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Return each file's ``location``, size, modification time, header check and optional SHA-256.

    Unreadable files have a ``read_error`` and are not ``valid``. Hashing a file cannot be
    parallelized, so files are distributed across tasks and each is streamed by a single task.
    """
    listing_schema = StructType.fromDDL(_FILE_SCHEMA)
    inspection_schema = StructType.fromDDL(
        f"{_FILE_SCHEMA}, header binary, sha256 string, read_error string"
    )
    listing_arrow_schema = to_arrow_schema(listing_schema)
    inspection_arrow_schema = to_arrow_schema(inspection_schema)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for root in batch["root"].to_pylist():
                for file_infos in _list_files_by_folder(root):
                    yield pa.RecordBatch.from_pylist(file_infos, listing_arrow_schema)

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_info in batch.to_pylist():
                result = _inspect_file(
                    file_info["location"], with_digest, max_record_bytes
                )
                yield pa.RecordBatch.from_pylist(
                    [file_info | result], inspection_arrow_schema
                )

    require_paths(spark, paths)
    roots = create_string_df(
        spark, "root", [files.qualify_path(spark, path) for path in paths]
    )
    listed_files = roots.mapInArrow(list_files, listing_schema)
    listed_files = listed_files.repartition(
        spark.sparkContext.defaultParallelism, "location"
    ).distinct()
    checked_files = csv_syntax.check_header(
        listed_files.mapInArrow(inspect_batches, inspection_schema),
        F.col("header").cast("string"),
    )
    return materialize(checked_files.withColumn("file_path", F.col("location")))


def _list_files_by_folder(root: str) -> Iterator[list[dict]]:
    filesystem, path = resolve_path(root)
    scheme = root.removesuffix(path)
    pending = [[path]]
    while pending:
        entries = filesystem.get_file_info(pending.pop())
        folders = {
            entry.path for entry in entries if entry.type == fs.FileType.Directory
        }
        pending += map(fs.FileSelector, folders)
        yield [
            dict(
                location=scheme + entry.path,
                file_size_bytes=entry.size,
                delivered_at=entry.mtime,
            )
            for entry in entries
            if entry.path not in folders
            and (
                entry.path == path
                or not _MARKER_FILE_PATTERN.fullmatch(entry.base_name)
            )
        ]


def _inspect_file(
    location: str, with_digest: bool, max_record_bytes: int
) -> dict[str, object]:
    result = {"header": b""}
    try:
        if with_digest:
            filesystem, path = resolve_path(location)
            with filesystem.open_input_stream(path, compression=None) as stream:
                result["sha256"] = hashlib.file_digest(stream, "sha256").hexdigest()
        with open_lines(location, 0, max_record_bytes) as reader:
            (result["header"],) = next(
                reader.records(float("inf"), False, step=1), [b""]
            )
    except OSError as error:
        result["read_error"] = str(error)
    return result
