"""Test the warehouse build, reconciliation checks, quality gates and published files."""

import csv
import json
import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanbook.errors import (
    InvalidSettings,
    InvalidSource,
    MissingOutput,
    PublicationBlocked,
)
from loanbook.operators.controls import reconciliation_checks
from loanbook.plans import publishing
from loanbook.plans.inputs import read_scenarios
from loanbook.policy import STANDARD_SCENARIOS, Policy
from loanbook.sources.tables import read_table
from loanbook.warehouse import build as build_module
from loanbook.warehouse.build import (
    FACT,
    TABLES,
    Build,
    build_warehouse,
    run_trial_build,
)
from loanbook.warehouse.bundle import BUNDLE_TABLES, export_bundle
from loanbook.warehouse.extracts import (
    export_extracts,
    read_extracts,
    reconcile_extracts,
)
from loanbook.warehouse.marts import MARTS
from loanbook.warehouse.release import OUTPUTS, release, release_from_files
from loanbook.warehouse.review import write_review
from tests.builders import (
    to_csv_bytes,
    make_table_deliveries,
    make_delivery,
    make_dataframe,
    make_loan,
    make_six_loans,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    index_by_key,
    collect_dicts,
    is_close,
    run_sql_query,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir, tmp_path_factory):
    """Build and publish a full release from the sample tables."""
    records = read_table(spark, sample_dir, "raw_loans")
    output_dir = tmp_path_factory.mktemp("sample")
    return release(
        records, str(output_dir), scenarios=read_scenarios(spark, sample_dir)
    )


def get_published_path(result, output_name):
    return Path(result.path(output_name))


def read_published_bytes(result):
    paths = [*get_published_path(result, "extracts").iterdir()]
    paths += [
        get_published_path(result, "review"),
        get_published_path(result, "bundle"),
    ]
    return {path: path.read_bytes() for path in paths}


def sort_in_published_order(name, rows, key_columns):
    leading_sort_key = {
        "segment_performance": lambda row: (row["segment_type"], -row["default_rate"]),
        "segment_economics": lambda row: (row["segment_type"], -row["default_rate"]),
        "open_book_segments": lambda row: (
            row["segment_type"],
            -row["outstanding_exposure"],
        ),
        "expected_loss_summary": lambda row: row["pd_multiplier"],
        "expected_loss_detail": lambda row: row["pd_multiplier"],
    }.get(name, lambda row: 0)
    return sorted(
        rows,
        key=lambda row: (
            leading_sort_key(row),
            [(row[k] is None, row[k]) for k in key_columns],
        ),
    )


def format_row_key(row, key_columns):
    return "|".join("" if row[name] is None else str(row[name]) for name in key_columns)


def test_all_warehouse_tables_match_expected_rows(sample, sample_dir):
    assert len(TABLES) == 14
    for table in set(TABLES) - {"dim_scenario"}:
        query = table.removeprefix("mart_").removeprefix("dim_")
        assert_same_rows(sample.build.table(table), run_sql_query(sample_dir, query))
    scenarios = read_table(sample.build.spark, sample_dir, "stress_scenarios")
    assert_same_rows(sample.build.table("dim_scenario"), scenarios)


def test_extracts_round_trip_marts_in_published_order(sample):
    extracts_dir = get_published_path(sample, "extracts")
    assert {path.name for path in extracts_dir.iterdir()} == {
        f"{name}.csv" for name in MARTS
    }
    published_rows = index_by_key(sample.rows("extracts"), "extract_name", "position")
    for name, mart in MARTS.items():
        rows = sort_in_published_order(
            name, collect_dicts(sample.build.mart(name)), mart.key
        )
        with open(extracts_dir / f"{name}.csv", newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == list(rows[0])
        for position, (record, row) in enumerate(zip(records, rows, strict=True), 1):
            for text, value in zip(record, row.values(), strict=True):
                assert (
                    text if isinstance(value, str) else json.loads(text or "null")
                ) == value
            entry = published_rows.pop((name, position))
            assert next(csv.reader([entry.csv_record])) == record
            assert entry.row_key == format_row_key(row, mart.key)
    assert not published_rows


def test_modified_extract_fails_reconciliation(spark, sample, tmp_path):
    export_extracts(sample.build, str(tmp_path))
    extract_path = tmp_path / "open_book_segments.csv"
    header, _, *remaining_lines = extract_path.read_text().splitlines(keepends=True)
    extract_path.write_text(header + "".join(remaining_lines))
    checks = reconcile_extracts(
        read_extracts(spark, str(tmp_path)), sample.build.table(FACT)
    )
    failed_checks = checks.filter("NOT passed").select("extract_name", "breakdown")
    assert failed_checks.collect() == [("open_book_segments", "grade")]


def test_bundle_contains_all_marts_with_sorted_keys_and_explicit_nulls(sample):
    def parse_sorted_object(pairs):
        assert [name for name, _ in pairs] == sorted(name for name, _ in pairs)
        return dict(pairs)

    document = json.loads(
        get_published_path(sample, "bundle").read_bytes(),
        object_pairs_hook=parse_sorted_object,
    )
    tables = document.pop("tables")
    assert document == {
        "schema_version": "1.0.0",
        "project": "loanbook",
        "quality": {"warehouse_reconciled": True, "reconciliation_check_count": 6},
        "population_contract": {
            "historical_maturity_cutoff": "2018-12-31",
            "source_observation_month_proxy": "2019-04-01",
            "historical_exposure": "funded_principal",
            "open_book_ead": "outstanding_principal",
            "scenario_interpretation": "lifetime_benchmark_sensitivity",
        },
    }
    assert len(tables) == 11
    published_rows = index_by_key(sample.rows("bundle"), "table_key", "position")
    for name, mart in BUNDLE_TABLES.items():
        rows = sort_in_published_order(
            name, collect_dicts(sample.build.mart(mart.name)), mart.key
        )
        assert tables[name] == rows
        for position, row in enumerate(rows, 1):
            entry = published_rows.pop((name, position))
            assert entry.row_key == format_row_key(row, mart.key)
            assert json.loads(entry.json_record) == row
    assert not published_rows


@pytest.mark.usefixtures("many_partitions")
def test_bundle_preserves_rows_and_order_of_large_mart(
    spark, sample, tmp_path, configure, monkeypatch
):
    configure("spark.sql.files.maxPartitionBytes", 1_000_000)
    large_mart = spark.range(510_000).selectExpr(
        "lpad(id, 6, '0') AS metric", "double(id) AS value"
    )
    empty_mart = sample.build.mart("segment_economics").limit(0)
    overrides = {"data_quality_summary": large_mart, "segment_economics": empty_mart}
    build = Build(sample.build.version)
    monkeypatch.setattr(
        build, "mart", lambda name: overrides.get(name) or sample.build.mart(name)
    )
    rows = export_bundle(build, str(tmp_path / "all.json")).filter(
        "table_key = 'data_quality'"
    )
    assert rows.filter("position = int(row_key) + 1").count() == 510_000
    tables = json.loads((tmp_path / "all.json").read_bytes())["tables"]
    assert [row["value"] for row in tables["data_quality"]] == list(range(510_000))
    assert tables["segment_economics"] == []


def test_review_metrics_match_source_queries(sample, sample_dir):
    item_columns = {
        "segment_risk_spread": "segment_type",
        "top_default_contributor": "purpose",
        "expected_loss_summary": "scenario_key",
    }
    metrics = index_by_key(sample.rows("review"), "source_query", "item", "metric")
    partial_metric_counts = {"executive_summary": 6, "credit_economics_summary": 8}
    sources = {source for source, _, _ in metrics}
    assert len(sources) == 10
    for source in sources:
        expected = {
            (source, row.get(item_columns.get(source), ""), metric): value
            for row in run_sql_query(sample_dir, source)
            for metric, value in row.items()
            if not isinstance(value, str)
        }
        actual = {key: row.value for key, row in metrics.items() if key[0] == source}
        assert len(actual) == partial_metric_counts.get(source, len(expected))
        assert all(is_close(value, expected[key]) for key, value in actual.items())

    text = get_published_path(sample, "review").read_text()
    assert all(f"- {row.finding}\n" in text for row in metrics.values())
    rate = metrics["executive_summary", "", "matured_default_rate"]
    assert f"{rate.value:.2%}" in rate.finding
    assert "15,000 records" in metrics["population_funnel", "", "raw_rows"].finding
    assert (
        "decrease, $-"
        in metrics["expected_loss_summary", "upturn", "expected_loss"].finding
    )
    for phrase in (
        "2018-12-31",
        "2019-04-01",
        "1,000 loans",
        "assumptions, not observed outcomes",
    ):
        assert phrase in text
    assert text.count("\n## ") >= 5
    (purpose,) = {
        item for source, item, _ in metrics if source == "top_default_contributor"
    }
    assert (
        f"- Audit a sample of {purpose} loans"
        in text.partition("## Suggested actions")[2]
    )


def test_review_reports_when_no_segment_meets_minimum_size(sample, tmp_path):
    write_review(sample.build, str(tmp_path / "review.md"), min_loans=10**9)
    assert (
        "No segment comparison meets the minimum"
        in (tmp_path / "review.md").read_text()
    )


@pytest.mark.parametrize(
    ("mart", "column", "change", "failing"),
    [
        ("open_book_summary", "outstanding_exposure", "0.06", "open_book_summary_ead"),
        (
            "expected_loss_summary",
            "exposure_at_default",
            "1",
            "expected_loss_population_ead",
        ),
        (
            "expected_loss_summary",
            "exposure_at_default",
            "int(scenario_key = 'severe')",
            "scenario_ead_consistency",
        ),
        (
            "credit_economics_summary",
            "observed_lgd_proxy",
            "1e-8",
            "lgd_recovery_identity",
        ),
    ],
)
def test_modified_mart_fails_reconciliation(sample, mart, column, change, failing):
    names = ("credit_economics_summary", "open_book_summary", "expected_loss_summary")
    marts = {name: sample.build.mart(name) for name in names}
    marts[mart] = marts[mart].withColumn(column, F.col(column) + F.expr(change))
    checks = reconciliation_checks(sample.build.table(FACT), *marts.values())
    assert [row.check_name for row in checks.filter("NOT passed").collect()] == [
        failing
    ]


def test_checks_tolerate_rounding_error_on_large_balances(spark, tmp_path):
    rng = random.Random(0)
    records = make_six_loans() + [
        make_loan(
            "Current",
            out_prncp=rng.randrange(10**15) / 100,
            grade=rng.choice("ABCDEFG"),
            issue_d=f"Jan-{rng.randint(2000, 2018)}",
        )
        for _ in range(3_000)
    ]
    build = build_warehouse(
        make_dataframe(spark, "raw_loans", records).repartition(7), str(tmp_path)
    )
    assert all(build.verdicts.values())


def test_trial_build_without_baseline_returns_null_for_loss_checks(spark, tmp_path):
    records = make_dataframe(spark, "raw_loans", make_six_loans())
    checks = run_trial_build(
        records, str(tmp_path), scenarios=STANDARD_SCENARIOS[1:]
    ).collect()
    assert len(checks) == 6
    assert {row.check_name: row.passed for row in checks if not row.passed} == {
        "expected_loss_population_ead": None,
        "scenario_ead_consistency": None,
    }


def test_failed_check_preserves_previous_outputs(spark, tmp_path):
    valid_file = make_delivery("a.csv", to_csv_bytes(make_six_loans()))
    files = make_table_deliveries(
        spark, valid_file, make_delivery("bad.csv", b"id;grade\n")
    )
    first_release, rejected = release_from_files(files, str(tmp_path))
    first_release.raise_if_blocked()
    assert [row.file_path for row in rejected.collect()] == ["bad.csv"]
    bytes_before = read_published_bytes(first_release)

    bad_data_file = make_delivery(
        "b.csv",
        to_csv_bytes([make_loan(id="1"), make_loan(total_pymnt=5), make_loan()]),
    )
    blocked_release, _ = release_from_files(
        make_table_deliveries(spark, valid_file, bad_data_file), str(tmp_path)
    )
    with pytest.raises(
        PublicationBlocked, match="cash_flow_identity, unique_loan_grain"
    ):
        blocked_release.raise_if_blocked()
    assert not blocked_release.written
    assert read_published_bytes(blocked_release) == bytes_before
    for output in OUTPUTS:
        assert blocked_release.rows(output).isEmpty()
        assert blocked_release.rows(output).dtypes == first_release.rows(output).dtypes
    inventory = index_by_key(blocked_release.inventory(), "table_name")
    assert inventory[FACT].row_count == 9
    assert [row.extract_rows for row in inventory.values()] == [None] * 14

    corrected_release, _ = release_from_files(files, str(tmp_path))
    corrected_release.raise_if_blocked()


def test_null_check_result_blocks_only_bundle(spark, tmp_path):
    policy = Policy(snapshot_date=date(2017, 6, 30))
    result = release(
        make_dataframe(spark, "raw_loans", [make_loan()]), str(tmp_path), policy
    )
    assert set(result.written) == {"extracts", "review"}
    assert "lgd_recovery_identity" in result.blocked["bundle"]
    assert not get_published_path(result, "bundle").exists()
    assert "2017-06-30" in get_published_path(result, "review").read_text()
    assert index_by_key(result.inventory(), "table_name")["mart_open_book_segments"][
        1:
    ] == (0, 0)


def test_non_finite_number_blocks_bundle(spark, tmp_path):
    overflow_loan = make_loan("Current", int_rate="1e308")
    records = make_dataframe(spark, "raw_loans", [*make_six_loans(), overflow_loan])
    result = release(records, str(tmp_path), outputs=["bundle"])
    assert "a non-finite number in open_book" in result.blocked["bundle"]


def test_interrupted_build_preserves_previous_build(spark, tmp_path, monkeypatch):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with pytest.raises(MissingOutput):
        Build.latest(spark, str(tmp_path))
    build_warehouse(make_dataframe(spark, "raw_loans", make_six_loans()), str(tmp_path))
    subset_df = make_dataframe(spark, "raw_loans", make_six_loans()[:2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(build_module, "check_marts", raise_interrupted)
        build_warehouse(subset_df, str(tmp_path))
    assert Build.latest(spark, str(tmp_path)).table(FACT).count() == 6
    build_warehouse(subset_df, str(tmp_path))
    assert Build.latest(spark, str(tmp_path)).table(FACT).count() == 2


def test_invalid_input_is_rejected_before_any_write(spark, tmp_path):
    records = make_dataframe(spark, "raw_loans", make_six_loans())
    with pytest.raises(InvalidSettings, match="baseline"):
        release(records, str(tmp_path), scenarios=STANDARD_SCENARIOS[1:])
    with pytest.raises(InvalidSource, match="term"):
        release(records.drop("term"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_build_from_files_reconciles_combined_extract(spark, sample_dir, tmp_path):
    records = run_sql_query(sample_dir, "ingest_source_files")
    extract_dir = write_tables(
        tmp_path,
        raw_loans=sorted(
            records, key=lambda row: (row["file_path"], row["record_number"])
        ),
        stress_scenarios=collect_dicts(
            read_table(spark, sample_dir, "stress_scenarios")
        ),
    )
    checks = run_sql_query(extract_dir, "reconciliation_checks")
    check_results = [check["passed"] for check in checks]
    publish_flags = {
        "extracts_written": False not in check_results,
        "bundle_written": all(check_results),
    }
    result = publishing.gated_build_from_files(spark, sample_dir)
    assert_same_rows(result, [{**check, **publish_flags} for check in checks])
