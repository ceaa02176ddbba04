"""Parallel reader for very large CSV files that may contain multiline fields.

Files are split into byte-range blocks. A task cannot tell whether its block starts inside a quoted
field, so the first pass counts records for both initial quote states. Combining the block summaries
in order resolves each block's actual quote state and first record number. The second pass then
reads the records that start in each block. Record text is never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanbook.errors import InvalidSource
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.operators.ordering import running_totals
from loanbook.sources import csv_syntax
from loanbook.sources.csv_records import (
    COMPRESSED_SUFFIX_PATTERN,
    MAX_RECORD_BYTES,
    RECORD_TOO_LONG,
    cut,
    open_lines,
)
from loanbook.sources.listing import inspect_files
from loanbook.storage.scratch import materialize

_FILES_NAMED_IN_ERROR = 10
_BLOCK_COLUMNS = ["location", "block_start", "block_end"]
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}
# Statistics per initial quote state: the number of records starting in the block, whether it ends
# inside quotes, the bytes before its first record, and the sizes of its last and longest records.
_BLOCK_STAT_TYPES = dict(
    records="long", open="boolean", rest="long", last="long", longest="long"
)


def read_extract(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the loan columns of CSV files as strings, with a gapless ``source_row_number``.

    Files are ordered by path, and each is parsed using its own header. The whole extract is
    rejected if any header is missing a loan column or any file is unreadable.
    """
    files = inspect_files(spark, paths, with_digest=False)
    files = files.where((F.size("header") > 0) | F.col("read_error").isNotNull())
    header_error = F.concat(F.lit("lacks "), F.array_join("missing_columns", ", "))
    if not _validate_and_count_files(
        files, F.when(~F.col("valid"), F.coalesce("read_error", header_error))
    ):
        raise InvalidSource(f"no CSV header in {', '.join(paths)}")
    scan = CsvScan(files)
    _validate_and_count_files(scan.errors(), F.col("read_error"))
    return csv_syntax.parse_loan_columns(
        scan.numbered_throughout(), "source_row_number"
    )


def _validate_and_count_files(files: DataFrame, error: Column) -> int:
    """Return the file count, raising ``InvalidSource`` if any file has an error."""
    file_count, error_count = files.agg(F.count("*"), F.count(error)).first()
    if error_count:
        errors = files.select(
            F.concat("location", F.lit(": "), error).alias("fault")
        ).dropna()
        details = "; ".join(
            row.fault for row in errors.sort("fault").take(_FILES_NAMED_IN_ERROR)
        )
        raise InvalidSource(
            f"unusable files ({error_count} in all; see validate --deep): {details}"
        )
    return file_count


class CsvScan:
    """Two-pass scan of files from ``listing.inspect_files``. Construction runs the first pass."""

    def __init__(
        self, files: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
    ) -> None:
        spark = files.sparkSession
        file_size = F.col("file_size_bytes")
        cores = spark.sparkContext.defaultParallelism
        file_count, total_bytes = files.agg(
            F.count("*"), or_zero(F.sum(file_size))
        ).first()
        max_partition_bytes = (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        )
        block_bytes = min(max_partition_bytes, max(total_bytes // cores + 1, 1 << 20))
        num_tasks = max(
            min(cores, file_count + total_bytes // block_bytes),
            total_bytes // block_bytes,
            1,
        )
        self._tasks = min(
            num_tasks,
            int(spark.conf.get("spark.sql.files.maxPartitionNum") or num_tasks),
        )
        self._limit = max_record_bytes

        step = F.when(
            F.col("location").rlike(COMPRESSED_SUFFIX_PATTERN), 2**62
        ).otherwise(block_bytes)
        start = F.explode(
            F.sequence(F.lit(0), F.greatest(file_size - 1, F.lit(0)), step)
        )
        positions = csv_syntax.column_positions("header")
        block_columns = alias_columns(positions=positions, block_start=start)
        blocks = files.select("location", "file_path", *block_columns)
        blocks = blocks.withColumn("block_end", F.col("block_start") + step)
        stat_fields = [
            f"{stat}_if_{state} {dtype}"
            for state in _INITIAL_QUOTE_STATES
            for stat, dtype in _BLOCK_STAT_TYPES.items()
        ]
        stats_schema = StructType.fromDDL(
            ", ".join([*stat_fields, "read_error string"])
        )
        schema = StructType([*blocks.schema.toNullable(), *stats_schema])
        summarize = partial(
            _summarize_blocks, to_arrow_schema(schema), max_record_bytes
        )
        summaries = blocks.repartition(self._tasks).mapInArrow(summarize, schema)
        self._blocks = materialize(_resolve_block_states(summaries, max_record_bytes))

    def errors(self) -> DataFrame:
        """Return ``location`` and ``read_error`` for each file skipped due to a read error."""
        failed_files = self._blocks.where("block_start = 0 AND read_error IS NOT NULL")
        return failed_files.select("location", "read_error")

    def with_errors(self, files: DataFrame) -> DataFrame:
        """Fill null ``read_error`` values in the inspected files with errors from this scan."""
        joined = files.join(self.errors().toDF("location", "met"), "location", "left")
        return joined.withColumn("read_error", F.coalesce("read_error", "met")).drop(
            "met"
        )

    def records(self) -> DataFrame:
        """Return each ``record`` with ``file_path``, header ``positions`` and ``record_number``."""
        return self._read(
            self._blocks, F.lit(0), "record_number", ["file_path", "positions"]
        )

    def numbered_throughout(self) -> DataFrame:
        """Return ``positions``, ``record`` and a ``source_row_number`` sequential across files."""
        records_before = F.col("records_before")
        record_count = F.col("records")
        loan_counts = {"loans": record_count - (records_before == 0).cast("int")}
        blocks = running_totals(
            self._blocks.where(record_count > 0), _BLOCK_COLUMNS, loan_counts
        )
        row_offset = F.col("running_loans") - (records_before + record_count - 1)
        return self._read(blocks, row_offset, "source_row_number", ["positions"])

    def _read(
        self, blocks: DataFrame, row_offset: Column, number: str, keep: list[str]
    ) -> DataFrame:
        readable_blocks = blocks.where(
            F.col("read_error").isNull() & (F.col("records") > 0)
        ).select(
            *_BLOCK_COLUMNS,
            *keep,
            "starts_inside",
            "records_before",
            row_offset.alias("earlier"),
        )
        record_schema = StructType.fromDDL(f"{number} long, record binary")
        records = readable_blocks.repartition(self._tasks).mapInArrow(
            partial(_read_blocks, number, keep, self._limit),
            StructType([*readable_blocks.select(keep).schema, *record_schema]),
        )
        return records.withColumn("record", F.col("record").cast("string"))


def _summarize_blocks(
    schema: pa.Schema, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = [
            block | _summarize_block(block, max_record_bytes)
            for block in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(summaries, schema)


def _summarize_block(block: dict, max_record_bytes: int) -> dict[str, object]:
    initial_stats = dict.fromkeys(_BLOCK_STAT_TYPES, 0)
    stats_by_state = {
        state: initial_stats | {"open": in_quotes}
        for state, in_quotes in _INITIAL_QUOTE_STATES.items()
    }
    try:
        with open_lines(
            block["location"], block["block_start"], max_record_bytes
        ) as reader:
            for chunk in reader.up_to(block["block_end"]):
                for stats in stats_by_state.values():
                    remainder, records, stats["open"] = cut(chunk, stats["open"])
                    stats["last" if stats["records"] else "rest"] += len(remainder)
                    sizes = [stats["last"], *map(len, records)]
                    stats.update(last=sizes[-1], longest=max(stats["longest"], *sizes))
                    stats["records"] += len(records)
    except OSError as error:
        return {"read_error": str(error)}
    return {
        f"{name}_if_{state}": value
        for state, stats in stats_by_state.items()
        for name, value in stats.items()
    }


def _resolve_block_states(blocks: DataFrame, max_record_bytes: int) -> DataFrame:
    """Resolve each block's initial quote state and propagate read errors to all of a file's blocks.

    A block either preserves the quote state, toggles it, or resets it to a fixed value. The state
    is therefore the value at the last reset, inverted once for each toggling block since.
    """

    def resolve_stat(name: str) -> Column:
        if_inside = F.col(f"{name}_if_inside")
        if_outside = F.col(f"{name}_if_outside")
        return F.when(F.col("starts_inside"), if_inside).otherwise(if_outside)

    file_window = Window.partitionBy("location")
    preceding_window = file_window.orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_if_outside = F.col("open_if_outside")
    open_if_inside = F.col("open_if_inside")
    reset_parity = F.when(
        open_if_outside == open_if_inside, open_if_outside.cast("int") + F.col("flips")
    )
    last_reset_parity = or_zero(
        F.last(reset_parity, ignorenulls=True).over(preceding_window)
    )
    prefix_bytes = F.last(
        F.nullif(resolve_stat("last"), F.lit(0)), ignorenulls=True
    ).over(preceding_window)
    remainder_bytes = F.sum(resolve_stat("rest")).over(
        Window.partitionBy("location", "records_before")
    )
    length_error = F.when(F.col("longest") > max_record_bytes, RECORD_TOO_LONG)
    return (
        blocks.withColumn(
            "flips",
            F.count_if(open_if_outside & ~open_if_inside).over(preceding_window),
        )
        .withColumn("starts_inside", (last_reset_parity + F.col("flips")) % 2 == 1)
        .withColumn("records", resolve_stat("records"))
        .withColumn("records_before", or_zero(F.sum("records").over(preceding_window)))
        .withColumn(
            "longest",
            F.greatest(resolve_stat("longest"), prefix_bytes + remainder_bytes),
        )
        .withColumn(
            "read_error",
            F.max(F.coalesce("read_error", length_error)).over(file_window),
        )
    )


def _read_blocks(
    number: str,
    keep: list[str],
    max_record_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, block in enumerate(batch.to_pylist()):
            record_offset = block["records_before"]
            with open_lines(
                block["location"], block["block_start"], max_record_bytes
            ) as reader:
                for records in reader.records(
                    block["block_end"], block["starts_inside"]
                ):
                    record_numbers = record_offset + np.arange(len(records))
                    record_offset += len(records)
                    columns = {
                        name: batch[name].take(np.full(len(records), row_index))
                        for name in keep
                    }
                    columns |= {
                        number: block["earlier"] + record_numbers,
                        "record": pa.array(records),
                    }
                    yield pa.record_batch(columns).slice(int(record_numbers[0] == 0))
