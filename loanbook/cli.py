"""The command line. It exits with 1, saying why, when a job refuses its input or is blocked."""

import argparse
import inspect
import re
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from loanbook.errors import InvalidSettings, LoanBookError, PublicationBlocked
from loanbook.models.training import ModelRun, score_with_saved_model
from loanbook.operators.segment_risk import MIN_SEGMENT_LOANS
from loanbook.operators.sensitivity import invalid_policies, policy_loss_sensitivity
from loanbook.plans.catalog import QUERIES, run_query
from loanbook.plans.inputs import read_loans, read_scenarios
from loanbook.session import get_session
from loanbook.settings import Settings, load_settings
from loanbook.sources import validation
from loanbook.sources.deliveries import read_deliveries
from loanbook.sources.tables import read_parquet, read_table, table_path
from loanbook.storage.scratch import materialize
from loanbook.streaming.catalog import JOBS
from loanbook.streaming.sources import watch_folder
from loanbook.warehouse import release
from loanbook.warehouse.build import Build, write_fact_table
from loanbook.warehouse.bundle import export_bundle
from loanbook.warehouse.comparison import diff_mart_metrics
from loanbook.warehouse.extracts import export_extracts
from loanbook.warehouse.intake import RawLoanTable, quarantine_updates
from loanbook.warehouse.review import write_review

Command = Callable[[SparkSession, Namespace, Settings], None]


def _print_rows(rows: DataFrame) -> None:
    """One JSON object per line, fetched a partition at a time."""
    for row in validation.as_json(rows).toLocalIterator():
        print(row.json)


def validate(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Check CSV files for the required columns and print one JSON result per file."""
    results = materialize(validation.validate_paths(spark, args.paths, deep=args.deep))
    _print_rows(results.orderBy("file_path"))
    validation.require_valid(results)


def verify(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Compare the files in a folder with the digests pinned in a manifest."""
    manifest = validation.read_manifest(spark, args.manifest)
    verdicts = validation.verify_folder(spark, args.folder, manifest)
    _print_rows(verdicts.orderBy("file_path"))
    validation.require_matching_checksums(verdicts)


def ingest(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Add delivered files to a raw table, and print the files that were rejected."""
    table = RawLoanTable(spark, args.output)
    table.ingest(read_deliveries(spark, args.deliveries))
    _print_rows(table.rejected())


def fact(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Store the typed fact table of an extract, without any mart."""
    stored = write_fact_table(
        release.read_source(spark, args.source), args.output, settings.policy
    )
    print(f"{stored.count():,} loans stored")


def build(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Rebuild the warehouse from an extract and publish what its checks allow."""
    records = release.read_source(spark, args.source)
    result = release.release(
        records, args.output, settings.policy, settings.scenarios, args.publish
    )
    _print_rows(result.inventory())
    result.raise_if_blocked()


def build_from_files(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Take in delivered files, build the warehouse from them and publish what its checks allow."""
    files = read_deliveries(spark, args.deliveries)
    result, rejected = release.release_from_files(
        files, args.output, settings.policy, settings.scenarios
    )
    _print_rows(rejected)
    _print_rows(result.build.mart("reconciliation_checks"))
    result.raise_if_blocked()


def reconcile(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Check the stored marts against the stored fact table once more."""
    checks = materialize(Build.latest(spark, args.warehouse).reconcile())
    _print_rows(checks)
    if failed := checks.filter("NOT passed").select("check_name").collect():
        raise PublicationBlocked("publication", [row.check_name for row in failed])


def compare(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Print the mart figures that the last build changed."""
    later = Build.latest(spark, args.warehouse)
    earlier = Build.latest(spark, args.against) if args.against else later.previous()
    _print_rows(diff_mart_metrics(earlier, later).orderBy("mart", "row_key", "metric"))


def extracts(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write one CSV file per mart from the last build."""
    export_extracts(Build.latest(spark, args.warehouse), args.output)


def bundle(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write the dashboard's JSON document from the last build."""
    export_bundle(Build.latest(spark, args.warehouse), args.output)


def review(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Write the executive credit review from the last build."""
    write_review(
        Build.latest(spark, args.warehouse), args.output, args.min_segment_loans
    )


def sql(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run a Spark SQL query on the tables of the last build."""
    Build.latest(spark, args.warehouse).create_views()
    _print_rows(spark.sql(args.statement))


def screen_feed(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Split servicing updates into an accepted and a quarantine table."""
    updates = read_parquet(spark, args.updates, "loan_updates")
    accepted, quarantined = quarantine_updates(updates, args.output, settings.policy)
    print(f"{accepted.count():,} updates accepted, {quarantined.count():,} quarantined")


def stream(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run or resume a stream job on the files that land in its input table's folder."""
    job = JOBS[args.job].from_tables(spark, args.data, args.output, settings.policy)
    if args.backfill:
        job.backfill(args.data)
    else:
        inbox = table_path(args.data, job.source)
        rows = watch_folder(spark, inbox, job.source, args.files_per_batch)
        job.start(rows, args.interval).awaitTermination()
    print(f"{job.result().count():,} rows in the result")


def train(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Fit, calibrate and save the default models, and print how they compare."""
    run = ModelRun(
        read_parquet(spark, args.extract, "raw_loans"), args.output, settings.policy
    )
    _print_rows(run.compare().orderBy("period", "model"))
    _, report = run.calibrate()
    _print_rows(report.orderBy("period", "score"))


def score(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Store the default probability of an extract's open loans under a trained model."""
    records = read_parquet(spark, args.extract, "raw_loans")
    score_with_saved_model(records, args.model, settings.policy).write.parquet(
        args.output
    )


def policies(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Store expected loss under each alternative policy, and print the rules that any breaks."""
    listed = read_table(spark, args.data, "risk_policies")
    loans = read_loans(spark, args.data, settings)
    scenarios = read_scenarios(spark, args.data, settings)
    policy_loss_sensitivity(loans, listed, scenarios).write.parquet(args.output)
    _print_rows(invalid_policies(listed).orderBy("policy_key"))


def query(spark: SparkSession, args: Namespace, settings: Settings) -> None:
    """Run a ready-made query; print its rows or store them."""
    rows = run_query(args.name, spark, args.data, settings)
    if args.output:
        rows.write.parquet(args.output)
    else:
        _print_rows(rows)


_POSITIONAL_ARGS = {
    "source": "an extract: a .parquet table, a CSV file or a folder of CSV files",
    "extract": "the extract as a .parquet table",
    "model": "the output folder of the train command",
    "updates": "the servicing feed as a .parquet table",
    "deliveries": "a folder of CSV files, or a .parquet table of them",
    "folder": "the folder that the manifest's paths are relative to",
    "manifest": "a CSV file or .parquet table with file_path and pinned_sha256",
    "warehouse": "the warehouse folder inside the output of a build",
    "statement": "a query such as: SELECT * FROM mart_executive_summary",
    "data": "the folder that holds the input tables",
    "output": "where to write",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanbook", description="Credit analytics on Spark."
    )
    parser.add_argument(
        "--settings", help="a TOML file with the policy, scenarios and paths"
    )
    commands = parser.add_subparsers(title="commands", required=True, metavar="COMMAND")

    def add(
        run: Command, *operands: str, **choice: Sequence[str]
    ) -> argparse.ArgumentParser:
        about = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__.replace("_", "-"), help=about, description=about
        )
        command.set_defaults(run=run, operands=operands)
        for name, names in choice.items():
            command.add_argument(
                name, choices=names, metavar=name, help=", ".join(names)
            )
        for operand in operands:
            command.add_argument(operand, nargs="?", help=_POSITIONAL_ARGS[operand])
        return command

    command = add(validate)
    command.add_argument("paths", nargs="+", help="CSV files, or folders of them")
    command.add_argument(
        "--deep", action="store_true", help="also count records and hash bytes"
    )
    add(verify, "folder", "manifest")
    add(ingest, "deliveries", "output")
    add(fact, "source", "output")
    command = add(build, "source", "output")
    command.add_argument(
        "--publish", nargs="*", choices=release.OUTPUTS, default=["extracts"]
    )
    add(build_from_files, "deliveries", "output")
    add(reconcile, "warehouse")
    command = add(compare, "warehouse")
    command.add_argument(
        "--against", help="another warehouse, in place of the previous build"
    )
    add(extracts, "warehouse", "output")
    add(bundle, "warehouse", "output")
    command = add(review, "warehouse", "output")
    command.add_argument("--min-segment-loans", type=int, default=MIN_SEGMENT_LOANS)
    add(sql, "warehouse", "statement")
    add(screen_feed, "updates", "output")
    command = add(stream, "data", "output", job=list(JOBS))
    mode = command.add_mutually_exclusive_group()
    mode.add_argument("--interval", help='keep running, such as every "5 minutes"')
    mode.add_argument(
        "--backfill", action="store_true", help="replay a table that is complete"
    )
    command.add_argument("--files-per-batch", type=int)
    add(train, "extract", "output")
    add(score, "model", "extract", "output")
    add(policies, "data", "output")
    command = add(query, "data", name=list(QUERIES))
    command.add_argument("--output", help="a new folder for the result as Parquet")
    return parser


def _apply_default_paths(args: Namespace, settings: Settings) -> None:
    """Operands that were typed are the last ones. The others come from the settings' paths."""
    paths = {**settings.paths, "output": settings.paths.get(args.run.__name__)}
    if "build" in paths:
        paths.setdefault("warehouse", f"{paths['build']}/warehouse")
    typed = [
        value for name in args.operands if (value := getattr(args, name)) is not None
    ]
    left_out = args.operands[: len(args.operands) - len(typed)]
    for name, value in zip(args.operands, [*map(paths.get, left_out), *typed]):
        if value is None:
            raise InvalidSettings(
                f"give {' and '.join(args.operands)}, here or under [paths]"
            )
        setattr(args, name, value)


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        settings = load_settings(args.settings) if args.settings else Settings()
        _apply_default_paths(args, settings)
        args.run(SparkSession.getActiveSession() or get_session(), args, settings)
    except LoanBookError as error:
        print(f"loanbook: {error}", file=sys.stderr)
        return 1
    except StreamingQueryException as error:
        refusal = re.search(r"loanbook\.errors\.\w+: (.*)", str(error))
        if not refusal:
            raise
        print(f"loanbook: {refusal[1]}", file=sys.stderr)
        return 1
    return 0
