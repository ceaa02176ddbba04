"""End-to-end CLI tests covering input files, outputs and exit codes."""

import hashlib
import json
import math

import pyarrow.parquet as pq
import pytest

from loanbook.cli import main
from loanbook.models.features import FeatureEncoder
from loanbook.models.logistic import Calibration, LogisticModel
from loanbook.schema import LOAN_COLUMNS
from loanbook.storage.store import Store
from loanbook.streaming.feed import FeedControls
from tests.builders import (
    to_csv_bytes,
    write_stream_file,
    make_loan,
    make_six_loans,
    update,
    write_tables,
)
from tests.messy_book import SCENARIOS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def command(capsys):
    """Provide a CLI runner that returns the exit code, JSON rows from stdout, and stderr."""

    def run(*args):
        exit_code = main([str(arg) for arg in args])
        stdout, stderr = capsys.readouterr()
        return (
            exit_code,
            [json.loads(line) for line in stdout.splitlines() if line[0] == "{"],
            stderr,
        )

    return run


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "inbox" / "loans.csv"
    path.parent.mkdir()
    path.write_bytes(to_csv_bytes(make_six_loans()))
    return path


def test_validate(command, source, tmp_path):
    exit_code, (result,), _ = command("validate", "--deep", source)
    assert (exit_code, result["row_count"], result["column_count"]) == (0, 6, 23)
    exit_code, (result,), stderr = command("validate", tmp_path / "absent.csv")
    assert (exit_code, len(result["missing_columns"])) == (1, 23)
    assert "absent.csv" in stderr
    (tmp_path / "_bad.csv").write_text("junk")
    exit_code, (result,), stderr = command("validate", tmp_path / "_bad.csv")
    assert (exit_code, result["valid"]) == (1, False) and "_bad.csv" in stderr


def test_verify(command, source, tmp_path):
    manifest = tmp_path / "manifest.csv"
    checksum = hashlib.sha256(source.read_bytes()).hexdigest()
    manifest.write_text(f"file_path,pinned_sha256\nloans.csv,{checksum}\n")
    assert command("verify", source.parent, manifest)[0] == 0
    source.write_bytes(b"changed")
    exit_code, _, stderr = command("verify", source.parent, manifest)
    assert exit_code == 1 and "loans.csv" in stderr


def test_build_from_csv_then_publish_and_compare(command, source, tmp_path):
    settings = tmp_path / "settings.toml"
    warehouse = tmp_path / "out" / "warehouse"
    assert command("review", warehouse, tmp_path / "review.md")[0] == 1

    settings.write_text("snapshot_date = 2019-01-01")
    exit_code, tables, _ = command(
        "--settings", settings, "build", source, tmp_path / "out"
    )
    counts = {
        table["table_name"]: (table["row_count"], table["extract_rows"])
        for table in tables
    }
    assert (exit_code, len(counts)) == (0, 14)
    assert (counts["fact_loan"], counts["mart_expected_loss_summary"]) == (
        (6, None),
        (3, 3),
    )

    exit_code, checks, _ = command("reconcile", warehouse)
    assert (exit_code, [check["passed"] for check in checks]) == (0, [True] * 6)
    open_loans_sql = "SELECT count(*) AS n FROM fact_loan WHERE is_open_book"
    assert command("sql", warehouse, open_loans_sql)[:2] == (0, [{"n": 3}])
    assert command("extracts", warehouse, tmp_path / "csv")[0] == 0
    assert len(list((tmp_path / "csv").iterdir())) == 11
    assert (
        command("review", warehouse, tmp_path / "review.md", "--min-segment-loans", 1)[
            0
        ]
        == 0
    )
    assert (
        "Of 6 records, 4 are resolved (66.67%) and 4"
        in (tmp_path / "review.md").read_text()
    )
    assert command("bundle", warehouse, tmp_path / "web" / "all.json")[0] == 0
    bundle = json.loads((tmp_path / "web" / "all.json").read_text())
    assert bundle["population_contract"]["historical_maturity_cutoff"] == "2019-01-01"

    exit_code, _, stderr = command("compare", warehouse)
    assert exit_code == 1 and "no earlier build" in stderr
    assert command("build", source, tmp_path / "out", "--publish")[0] == 0
    exit_code, changes, _ = command("compare", warehouse)
    changed_metrics = {
        row["metric"]: row for row in changes if row["mart"] == "executive_summary"
    }
    assert (
        exit_code,
        changed_metrics["matured_loans"]["before"],
        changed_metrics["matured_loans"]["change"],
    ) == (0, 4, -1)
    assert "resolved_loans" not in changed_metrics
    assert any(row["row_key"] and row["after"] is None for row in changes)
    assert command("compare", warehouse, "--against", warehouse)[:2] == (0, [])


def test_blocked_build_reports_failed_checks(command, source, tmp_path):
    (source.parent / "again.csv").write_bytes(source.read_bytes())
    exit_code, _, stderr = command("build-from-files", source.parent, tmp_path / "out")
    assert exit_code == 1 and "unique_loan_grain" in stderr
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"raw", "warehouse"}


def test_ingest_prints_rejected_files(command, source, tmp_path):
    (source.parent / "bad.csv").write_bytes(to_csv_bytes([], LOAN_COLUMNS[1:]))
    exit_code, rejected, _ = command("ingest", source.parent, tmp_path / "raw")
    reason = {"missing_columns": ["id"], "error": "required columns are missing"}
    assert (exit_code, rejected) == (0, [{"file_path": "bad.csv", **reason}])


def test_stream_processes_only_new_files(spark, command, tmp_path):
    feed_dir = tmp_path / "data" / "loan_updates.parquet"
    for update_id in range(2):
        write_stream_file(
            feed_dir, "loan_updates", [update(update_id, "2019-05-01", make_loan(id=1))]
        )
        assert (
            command("stream", "feed-controls", feed_dir.parent, tmp_path / "job")[0]
            == 0
        )
    assert FeedControls(spark, str(tmp_path / "job")).result().first().deliveries == 2
    assert command("screen-feed", feed_dir, tmp_path / "screened")[0] == 0
    pq.write_table(
        pq.read_table(feed_dir / "part-0.parquet").drop_columns("dti"),
        feed_dir / "z.parquet",
    )
    exit_code, _, stderr = command(
        "stream", "feed-controls", feed_dir.parent, tmp_path / "job"
    )
    assert exit_code == 1 and "z.parquet lacks dti" in stderr


def test_fact(spark, command, source, tmp_path):
    for _ in range(2):
        assert command("fact", source, tmp_path / "fact")[0] == 0
    assert Store(spark, str(tmp_path / "fact")).latest().read("fact_loan").count() == 6


def test_train(command, messy_dir, tmp_path):
    exit_code, rows, _ = command("train", f"{messy_dir}/raw_loans.parquet", tmp_path)
    assert (exit_code, len(rows)) == (0, 9 + 4)
    assert (tmp_path / "logistic" / "calibration.json").exists()


def test_query(command, sample_dir, tmp_path):
    exit_code, (funnel,), _ = command("query", "population_funnel", sample_dir)
    assert (exit_code, funnel["raw_rows"]) == (0, 15_000)
    settings = tmp_path / "settings.toml"
    settings.write_text(
        "snapshot_date = 2019-01-01\n[scenarios.baseline]\npd_multiplier = 2"
    )
    input_dir = write_tables(
        tmp_path, raw_loans=make_six_loans(), stress_scenarios=SCENARIOS
    )
    for options, matured_count, scenario_count in [
        ((), 3, len(SCENARIOS)),
        (("--settings", settings), 4, 1),
    ]:
        _, (funnel,), _ = command(*options, "query", "population_funnel", input_dir)
        assert funnel["matured_loans"] == matured_count
        assert (
            len(command(*options, "query", "expected_loss_summary", input_dir)[1])
            == scenario_count
        )


def test_paths_default_to_settings_unless_passed_as_arguments(
    command, source, tmp_path
):
    settings = tmp_path / "settings.toml"
    settings.write_text(
        "[paths]\nsource = 'inbox/loans.csv'\nbuild = 'out'\nreview = 'a.md'"
    )
    assert command("--settings", settings, "build", "--publish")[0] == 0
    assert command("--settings", settings, "review")[0] == 0
    assert command("--settings", settings, "review", tmp_path / "b.md")[0] == 0
    assert (tmp_path / "a.md").read_text() == (tmp_path / "b.md").read_text()
    exit_code, _, stderr = command("--settings", settings, "bundle")
    assert exit_code == 1 and "[paths]" in stderr


def test_policies_reports_and_stores_rule_violations(
    spark, command, messy_dir, tmp_path
):
    exit_code, invalid_policies, _ = command("policies", messy_dir, tmp_path / "losses")
    assert exit_code == 0
    assert {
        "policy_key": "undated",
        "broken_rules": ["snapshot_date is set"],
    } in invalid_policies
    stored_df = spark.read.parquet(str(tmp_path / "losses"))
    assert stored_df.filter("valid != (size(broken_rules) = 0)").isEmpty()


def test_saved_model_scores_open_loans_in_new_extract(spark, command, tmp_path):
    records = [
        make_loan("Current", id=1, int_rate=10),
        make_loan("Current", id=2, int_rate=None),
        make_loan(id=3),
    ]
    extract_path = f"{write_tables(tmp_path, raw_loans=records)}/raw_loans.parquet"
    args = ("score", tmp_path / "run", extract_path, tmp_path / "scores")
    assert command(*args)[0] == 1

    model_path = str(tmp_path / "run" / "logistic")
    log_odds_ratio = math.log(3)
    model = LogisticModel(
        FeatureEncoder({"rate": 11.0}, {}),
        -10 * log_odds_ratio,
        {"rate": log_odds_ratio},
    )
    model.save(spark, model_path)
    Calibration(intercept=-log_odds_ratio).save(spark, model_path)
    assert command(*args)[0] == 0
    scores = spark.read.parquet(str(tmp_path / "scores")).collect()
    assert {row.loan_id: (row.raw_pd, row.calibrated_pd) for row in scores} == {
        "1": pytest.approx((0.5, 0.25)),
        "2": pytest.approx((0.75, 0.5)),
    }
