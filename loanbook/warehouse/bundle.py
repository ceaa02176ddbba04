"""Export all marts and metadata as one JSON bundle for a hosted dashboard. No loan-level data."""

import json
import math
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import PublicationBlocked
from loanbook.functions.columns import alias_columns
from loanbook.operators.joins import union_by_name
from loanbook.operators.ordering import running_totals
from loanbook.sources.listing import scan_files
from loanbook.storage import files
from loanbook.storage.concurrent import run_concurrently
from loanbook.warehouse.build import Build
from loanbook.warehouse.marts import MARTS, Mart, row_key

SCHEMA_VERSION = "1.0.0"
BUNDLE_ROW_SCHEMA = (
    "table_key string, position long, row_key string, json_record string"
)
_OUTPUT_LABEL = "dashboard bundle"

# Maps each bundle table to its source mart.
BUNDLE_TABLES = {
    "credit_economics": MARTS["credit_economics_summary"],
    "data_quality": MARTS["data_quality_summary"],
    "executive_summary": MARTS["executive_summary"],
    "expected_loss_detail": MARTS["expected_loss_scenarios"]._replace(
        sort_first=("pd_multiplier", "issue_year", "grade", "loan_status")
    ),
    "expected_loss_summary": MARTS["expected_loss_summary"],
    "open_book": MARTS["open_book_summary"],
    "open_book_segments": MARTS["open_book_segments"],
    "reconciliation_checks": MARTS["reconciliation_checks"],
    "segment_economics": MARTS["segment_economics"],
    "segment_performance": MARTS["segment_performance"],
    "vintage_performance": MARTS["vintage_performance"],
}


def export_bundle(build: Build, path: str) -> DataFrame:
    """Write the bundle with sorted keys and explicit nulls, then read back and return its rows.

    All checks must have passed and all numbers must be finite. Marts of any size are sorted and
    written in parallel, one row per line, and their part files are then streamed into one file.
    """
    build.require_all_checks_passed(_OUTPUT_LABEL)
    _require_finite(build)

    def write_bundle(folder: str) -> None:
        writers = [
            partial(_write_json_rows, build, mart, f"{folder}/{name}")
            for name, mart in BUNDLE_TABLES.items()
        ]
        run_concurrently(build.spark, writers)
        files.concatenate_files(
            build.spark, f"{folder}/part-0", _iter_bundle_parts(build, folder)
        )

    files.publish_file(build.spark, path, write_bundle)
    return read_bundle(build.spark, path)


def _require_finite(build: Build) -> None:
    """Reject NaN and infinity, which JSON cannot represent. Spark orders NaN above infinity."""
    max_values = []
    for name, mart in BUNDLE_TABLES.items():
        mart_df = build.mart(mart.name)
        abs_values = F.array(
            *[F.abs(column) for column, dtype in mart_df.dtypes if dtype == "double"]
        )
        max_values.append(
            mart_df.select(
                *alias_columns(table=F.lit(name), largest=F.array_max(abs_values))
            )
        )
    invalid_tables = (
        union_by_name(max_values)
        .filter(F.col("largest") >= math.inf)
        .select("table")
        .distinct()
        .collect()
    )
    if invalid_tables:
        reasons = sorted(
            f"a non-finite number in {row.table}" for row in invalid_tables
        )
        raise PublicationBlocked(_OUTPUT_LABEL, reasons)


def _write_json_rows(build: Build, mart: Mart, folder: str) -> None:
    """Write a mart's rows in export order, each as a comma-prefixed JSON object."""
    mart_df = build.mart(mart.name)
    record = F.to_json(
        F.struct(*sorted(mart_df.columns)), {"ignoreNullFields": "false"}
    )
    if sort_keys := mart.sort_keys():
        mart_df = mart_df.orderBy(*[key.asc_nulls_last() for key in sort_keys])
    mart_df.select(F.concat(F.lit(","), record)).write.text(folder, compression="none")


def _iter_bundle_parts(build: Build, folder: str) -> Iterator[bytes | tuple[str, int]]:
    """Yield the parts for ``files.concatenate_files``, skipping each table's leading comma."""
    metadata = {
        "schema_version": SCHEMA_VERSION,
        "project": "loanbook",
        "quality": {
            "warehouse_reconciled": True,
            "reconciliation_check_count": len(build.verdicts),
        },
        "population_contract": {
            "historical_maturity_cutoff": build.policy.snapshot_date.isoformat(),
            "source_observation_month_proxy": build.policy.source_observation_date.isoformat(),
            "historical_exposure": "funded_principal",
            "open_book_ead": "outstanding_principal",
            "scenario_interpretation": "lifetime_benchmark_sensitivity",
        },
    }
    prefix = json.dumps(metadata, sort_keys=True).removesuffix("}") + ', "tables": {'
    for name in sorted(BUNDLE_TABLES):
        yield f'{prefix}"{name}": [\n'.encode()
        file_names = files.list_names(build.spark, f"{folder}/{name}")
        part_names = [
            file_name for file_name in file_names if file_name.startswith("part-")
        ]
        part_paths = [
            f"{folder}/{name}/{file_name}" for file_name in sorted(part_names, key=len)
        ]
        for index, path in enumerate(
            path for path in part_paths if files.get_file_size(build.spark, path)
        ):
            yield path, int(index == 0)
        prefix = "], "
    yield b"]}}\n"


def read_bundle(spark: SparkSession, path: str) -> DataFrame:
    """Read a published bundle in parallel, returning each table row with its array position."""
    line = F.col("value")
    order_columns = alias_columns(
        block="_metadata.file_block_start", line=F.monotonically_increasing_id()
    )
    is_row = line.rlike(r"(?s)^,?\{.*\}$")
    is_table_start = line.endswith("[")
    counts = {"rows": is_row.cast("int"), "tables": is_table_start.cast("int")}
    lines = scan_files(spark, [path], "text").select(line, *order_columns)
    lines = running_totals(lines, ["block", "line"], counts)
    table_offsets = sorted(
        row.running_rows
        for row in lines.filter(is_table_start).take(len(BUNDLE_TABLES))
    )
    table_index = F.col("running_tables") - 1
    table_name = F.lit(sorted(BUNDLE_TABLES))[table_index]
    record = F.ltrim(line, F.lit(","))
    return lines.filter(is_row).select(
        *alias_columns(
            table_key=table_name,
            position=F.col("running_rows") - F.lit(table_offsets)[table_index],
            row_key=row_key(
                BUNDLE_TABLES, table_name, F.from_json(record, "map<string, string>")
            ),
            json_record=record,
        )
    )
