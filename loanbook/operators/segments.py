"""Aggregation by multiple segment types in one scan and one shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import BANDS
from loanbook.functions.columns import alias_columns
from loanbook.operators.joins import union_by_name

SEGMENT_KEYS = ("segment_type", "segment_value")
RISK_SEGMENTS = ("grade", "sub_grade", "purpose", "term", "state", *BANDS)

# Segment types that are not named after their fact column.
_SEGMENT_TO_FACT_COLUMN = {
    "term": "term_months",
    "status": "loan_status",
    "vintage": "issue_year",
}


def segment_column(segment_type: str) -> str:
    """Return the fact column name for a segment type."""
    return _SEGMENT_TO_FACT_COLUMN.get(segment_type, segment_type)


def segment_value(segment_type: str) -> Column:
    """Return the fact column for a segment type, cast to string."""
    return F.col(segment_column(segment_type)).cast("string")


def unpivot_segments(df: DataFrame, segment_types: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per segment type, adding ``segment_type`` and ``segment_value``.

    Null values are kept, so every type covers all rows and its subtotals sum to the portfolio.
    """
    values = [
        segment_value(segment_type).alias(segment_type)
        for segment_type in segment_types
    ]
    return df.unpivot(df.columns, values, *SEGMENT_KEYS)


def aggregate_by_segment(
    df: DataFrame, segment_types: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate by each segment type separately, including null values."""
    return (
        unpivot_segments(df, segment_types)
        .groupBy(*SEGMENT_KEYS)
        .agg(*alias_columns(measures))
    )


def drop_null_segments(segments: DataFrame) -> DataFrame:
    """Drop rows with a null segment value. Call this after computing portfolio shares."""
    return segments.filter(F.col("segment_value").isNotNull())


def with_subtotals(
    cells: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Roll up pre-aggregated cells to each grouping set in ``levels`` and to a grand ``total``.

    ``level`` distinguishes a rolled-up key from a null value. Unlike ``cube``, this returns a
    ``total`` row even for empty input.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    exploded = cells.withColumn("level", F.explode(F.lit([*levels, "total"])))
    levels_by_key = {
        key: [level for level, level_keys in levels.items() if key in level_keys]
        for key in keys
    }
    exploded = exploded.withColumns(
        {
            key: F.when(F.col("level").isin(levels_by_key[key]), F.col(key))
            for key in keys
        }
    )
    empty_total = cells.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level")
    )
    return (
        union_by_name([exploded, empty_total])
        .groupBy("level", *keys)
        .agg(*alias_columns(measures))
    )
