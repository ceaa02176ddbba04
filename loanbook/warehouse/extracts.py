"""Export the marts as CSV files for dashboard tools. Loans and dimensions are never exported."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.aggregates import sum_if
from loanbook.functions.columns import alias_columns
from loanbook.operators.economics import ECONOMICS_SEGMENTS
from loanbook.operators.open_book import OPEN_BOOK_SEGMENTS
from loanbook.operators.populations import (
    FULLY_MATURED,
    RESOLVED,
    is_matured,
    is_resolved,
)
from loanbook.operators.segments import RISK_SEGMENTS, segment_value
from loanbook.sources import csv_syntax
from loanbook.sources.listing import scan_files
from loanbook.storage.concurrent import run_concurrently
from loanbook.storage.files import publish_file
from loanbook.warehouse.build import Build
from loanbook.warehouse.marts import MARTS, Mart, row_key

EXTRACT_ROW_SCHEMA = (
    "extract_name string, position long, row_key string, csv_record string, "
    "values map<string, string>"
)

# Standard quoting, with no trimming. Null is written as an empty field, an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Per detail extract: the population that each breakdown must reconcile to, and the
# segment type whose null values it excludes. All scenarios share the "scenario" entry.
_COVERAGE = {
    "vintage_performance": {
        RESOLVED: ("resolved", None),
        FULLY_MATURED: ("matured", None),
    },
    "segment_performance": {
        segment_type: ("matured", segment_type) for segment_type in RISK_SEGMENTS
    },
    "segment_economics": {
        segment_type: ("matured", segment_type) for segment_type in ECONOMICS_SEGMENTS
    },
    "open_book_segments": {
        segment_type: ("open", segment_type) for segment_type in OPEN_BOOK_SEGMENTS
    },
    "expected_loss_scenarios": {"scenario": ("open", "grade")},
}


def export_extracts(build: Build, folder: str) -> DataFrame:
    """Write each mart to a single sorted ``<name>.csv``, then read back and return the rows.

    Nothing is written if any reconciliation check failed.
    """
    build.require_no_failed_check("CSV extracts")
    run_concurrently(
        build.spark,
        [partial(_export_mart, build, mart, folder) for mart in MARTS.values()],
    )
    return read_extracts(build.spark, folder)


def _export_mart(build: Build, mart: Mart, folder: str) -> None:
    mart_df = build.mart(mart.name).coalesce(1)
    if mart.key:
        mart_df = mart_df.sortWithinPartitions(
            *[key.asc_nulls_last() for key in mart.sort_keys()]
        )
    publish_file(
        build.spark,
        f"{folder}/{mart.name}.csv",
        mart_df.write.options(**CSV_OPTIONS).csv,
    )


def read_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Read each exported row with its file position, raw CSV record and parsed ``values`` map."""
    csv_files = scan_files(
        spark, [f"{folder}/{name}.csv" for name in MARTS], "binaryFile"
    )

    def parse_fields(record: Column) -> Column:
        return F.transform(csv_syntax.split_fields(record), csv_syntax.unquote)

    return (
        csv_files.select(
            F.substring_index("_metadata.file_name", ".", 1).alias("extract_name"),
            csv_syntax.split_records("content").alias("records"),
        )
        .withColumn("header", parse_fields(F.get("records", 0)))
        .select(
            "extract_name",
            "header",
            F.posexplode("records").alias("position", "csv_record"),
        )
        .filter(F.col("position") > 0)
        .withColumn(
            "values", F.map_from_arrays("header", parse_fields(F.col("csv_record")))
        )
        .select(
            "extract_name",
            F.col("position").cast("long"),
            row_key(MARTS, F.col("extract_name"), F.col("values")).alias("row_key"),
            "csv_record",
            "values",
        )
    )


def reconcile_extracts(extracts: DataFrame, loans: DataFrame) -> DataFrame:
    """Reconcile each breakdown from :func:`read_extracts` against totals recomputed from the loans.

    A breakdown passes if its loan count plus the unassigned loans equals the population count.
    """

    def coalesce_fields(*columns: str) -> Column:
        return F.coalesce(*[F.col("values")[column] for column in columns])

    exposure = coalesce_fields(
        "exposure", "funded_exposure", "outstanding_exposure", "exposure_at_default"
    )
    breakdown = coalesce_fields("population_scope", "segment_type", "scenario_key")
    coverage_key = F.coalesce(
        coalesce_fields("population_scope", "segment_type"), F.lit("scenario")
    )
    extract_totals = (
        extracts.filter(F.col("extract_name").isin(*_COVERAGE))
        .groupBy(
            "extract_name", *alias_columns(breakdown=breakdown, covers=coverage_key)
        )
        .agg(
            F.sum(coalesce_fields("loans").try_cast("long")).alias("extract_loans"),
            F.sum(exposure.try_cast("double")).alias("extract_exposure"),
        )
    )
    total_loans = F.col("extract_loans") + F.col("unassigned_loans")
    return (
        extract_totals.join(
            _population_totals(loans), ["extract_name", "covers"], "left"
        )
        .withColumn(
            "passed", (total_loans == F.col("population_loans")).eqNullSafe(True)
        )
        .drop("covers")
    )


def _population_totals(loans: DataFrame) -> DataFrame:
    """Compute one row of totals per ``_COVERAGE`` entry in a single pass over the loans."""
    population_flags = {
        "resolved": is_resolved(),
        "matured": is_matured(),
        "open": F.col("is_open_book"),
    }
    totals = []
    for extract, breakdowns in _COVERAGE.items():
        for breakdown, (population, segment_type) in breakdowns.items():
            exposure = (
                "outstanding_principal" if population == "open" else "funded_amount"
            )
            is_unassigned = (
                segment_value(segment_type).isNull() if segment_type else F.lit(False)
            )
            fields = alias_columns(
                extract_name=F.lit(extract),
                covers=F.lit(breakdown),
                population_loans=F.count_if(population),
                population_exposure=sum_if(population, exposure),
                unassigned_loans=F.count_if(F.col(population) & is_unassigned),
            )
            totals.append(F.struct(*fields))
    return (
        loans.withColumns(population_flags)
        .agg(F.array(*totals).alias("rows"))
        .select(F.inline("rows"))
    )
