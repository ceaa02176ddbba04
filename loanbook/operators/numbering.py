"""Consecutive row numbers for a wide table, without sorting it and usually without shuffling it."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.operators.joins import broadcast_if_small, fits_in_broadcast
from loanbook.operators.ordering import running_totals
from loanbook.storage.scratch import materialize


def add_row_numbers(df: DataFrame, position_col: str, output_col: str) -> DataFrame:
    """Add 1-based row numbers ordered by a unique integer column that may have gaps.

    Positions are packed into 64-bit bitmaps, and a row's number is the count of set bits up to and
    including its own. If the bitmaps are too large to broadcast, per-file offsets are used instead,
    provided each Parquet file holds a sorted, contiguous range of rows. The full table is shuffled
    only when neither approach applies.
    """
    bitmaps = _build_bitmaps(df, position_col)
    if fits_in_broadcast(bitmaps):
        return _number_by_bitmaps(df, F.broadcast(bitmaps), position_col, output_col)
    numbered = _number_by_file(df, bitmaps, position_col, output_col)
    return (
        _number_by_bitmaps(df, bitmaps, position_col, output_col)
        if numbered is None
        else numbered
    )


def _with_word_and_bit(df: DataFrame, position_col: str) -> DataFrame:
    bit = F.col(position_col).bitwiseAND(63).cast("int")
    return df.withColumns({"_word": F.shiftright(position_col, 6), "_bit": bit})


def _build_bitmaps(df: DataFrame, position_col: str) -> DataFrame:
    """Build a bitmap (``_used``) per 64 positions, with its highest row number (``_last``)."""
    words = _with_word_and_bit(df, position_col).groupBy("_word")
    words = words.agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_used"))
    running_counts = running_totals(words, ["_word"], {"rows": F.bit_count("_used")})
    return materialize(
        running_counts.select("_word", "_used", *alias_columns(_last="running_rows"))
    )


def _number_by_bitmaps(
    df: DataFrame, bitmaps: DataFrame, position_col: str, output_col: str
) -> DataFrame:
    remaining_set_bits = F.expr("bit_count(shiftrightunsigned(_used, _bit))")
    joined = _with_word_and_bit(df, position_col).join(bitmaps, "_word")
    return joined.withColumn(output_col, F.col("_last") - remaining_set_bits + 1).drop(
        "_bit", *bitmaps.columns
    )


def _number_by_file(
    df: DataFrame, bitmaps: DataFrame, position_col: str, output_col: str
) -> DataFrame | None:
    """Number rows by file offset plus row index, or return None if no constant offset is found."""
    # Hash paths so a million files can still be broadcast; a collision would only fail validation.
    metadata_cols = alias_columns(
        _file=F.xxhash64("_metadata.file_path"), _index="_metadata.row_index"
    )
    try:
        with_metadata = df.select("*", *metadata_cols)
    except AnalysisException:
        return None
    row_numbers = _number_by_bitmaps(
        with_metadata.select(position_col, "_file", "_index"),
        bitmaps,
        position_col,
        output_col,
    )
    offset = F.col(output_col) - F.col("_index")
    agg_exprs = alias_columns(
        _offset=F.min(offset), _is_run=F.min(offset) == F.max(offset)
    )
    file_offsets = broadcast_if_small(row_numbers.groupBy("_file").agg(*agg_exprs))
    if not file_offsets.filter(~F.col("_is_run")).isEmpty():
        return None
    numbered = with_metadata.join(file_offsets, "_file").withColumn(
        output_col, F.col("_offset") + F.col("_index")
    )
    return numbered.drop("_index", *file_offsets.columns)
