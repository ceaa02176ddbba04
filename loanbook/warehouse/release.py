"""End-to-end runs: read a source, build the warehouse and publish outputs that pass the checks."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.errors import PublicationBlocked
from loanbook.functions.columns import or_zero
from loanbook.policy import (
    STANDARD_POLICY,
    STANDARD_SCENARIOS,
    Policy,
    Scenario,
    validate_scenarios,
)
from loanbook.sources.deliveries import Deliveries
from loanbook.sources.large_csv import read_extract
from loanbook.sources.tables import is_table_path, read_extract_table
from loanbook.warehouse.build import Build, build_warehouse
from loanbook.warehouse.bundle import BUNDLE_ROW_SCHEMA, export_bundle
from loanbook.warehouse.extracts import EXTRACT_ROW_SCHEMA, export_extracts
from loanbook.warehouse.intake import RawLoanTable
from loanbook.warehouse.review import REVIEW_METRICS_SCHEMA, write_review

log = logging.getLogger(__name__)


class Output(NamedTuple):
    """A release output: its name in the output folder, its writer and its row schema."""

    file_name: str
    write: Callable[[Build, str], DataFrame]
    row_schema: str


OUTPUTS = {
    "extracts": Output("extracts", export_extracts, EXTRACT_ROW_SCHEMA),
    "review": Output("executive_review.md", write_review, REVIEW_METRICS_SCHEMA),
    "bundle": Output("dashboard.json", export_bundle, BUNDLE_ROW_SCHEMA),
}


@dataclass
class Release:
    """A completed build, its published outputs and the reasons any others were blocked."""

    build: Build
    folder: str
    written: dict[str, DataFrame] = field(default_factory=dict)
    blocked: dict[str, tuple[str, ...]] = field(default_factory=dict)

    def path(self, output: str) -> str:
        return f"{self.folder}/{OUTPUTS[output].file_name}"

    def publish(self, output: str) -> None:
        """Write an output if its quality gate passes; otherwise keep the previous version."""
        try:
            self.written[output] = OUTPUTS[output].write(self.build, self.path(output))
        except PublicationBlocked as exc:
            log.warning("%s", exc)
            self.blocked[output] = exc.reasons

    def raise_if_blocked(self) -> None:
        if self.blocked:
            reasons = sorted(
                {reason for reasons in self.blocked.values() for reason in reasons}
            )
            raise PublicationBlocked(", ".join(self.blocked), reasons)

    def rows(self, output: str) -> DataFrame:
        """Return the rows or metrics this run published for an output; empty if not written."""
        if output in self.written:
            return self.written[output]
        return self.build.spark.createDataFrame([], OUTPUTS[output].row_schema).limit(0)

    def inventory(self) -> DataFrame:
        """Return the row count of each table, and of its CSV extract if this run wrote one."""
        table_name = F.concat(F.lit("mart_"), "extract_name").alias("table_name")
        extract_counts = self.rows("extracts").groupBy(table_name).count()
        has_extract = F.col("table_name").startswith("mart_") & F.lit(
            "extracts" in self.written
        )
        return (
            self.build.row_counts()
            .join(extract_counts, "table_name", "left")
            .withColumn("extract_rows", F.when(has_extract, or_zero("count")))
            .drop("count")
        )


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """Read an all-string extract: Parquet for a ``.parquet`` path, otherwise CSV with a header."""
    if is_table_path(path):
        return read_extract_table(spark, path)
    return read_extract(spark, [path])


def release(
    records: DataFrame,
    folder: str,
    policy: Policy = STANDARD_POLICY,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
    outputs: Collection[str] = tuple(OUTPUTS),
) -> Release:
    """Build the warehouse in ``folder`` and publish the outputs that pass their quality gates."""
    build = build_warehouse(records, f"{folder}/warehouse", policy, scenarios)
    result = Release(build, folder)
    for output in outputs:
        result.publish(output)
    return result


def release_from_files(
    deliveries: Deliveries,
    folder: str,
    policy: Policy = STANDARD_POLICY,
    scenarios: Sequence[Scenario] = STANDARD_SCENARIOS,
) -> tuple[Release, DataFrame]:
    """Run :func:`release` on exactly these files; return the release and the rejected files.

    After a blocked run, fix or remove the invalid files and rerun; only changed files are
    parsed again.
    """
    validate_scenarios(scenarios)
    raw_table = RawLoanTable(deliveries.spark, f"{folder}/raw")
    raw_table.ingest(deliveries, keep_others=False)
    return (
        release(raw_table.as_extract(), folder, policy, scenarios),
        raw_table.rejected(),
    )
