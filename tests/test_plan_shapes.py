"""Tests for the physical plan properties that queries rely on at scale."""

import re

import pytest

from loanbook.operators import seasoning
from loanbook.operators.fact import fact_loan
from loanbook.operators.feed import validate_updates
from loanbook.operators.maturity import executive_summary
from loanbook.plans.catalog import QUERIES
from loanbook.sources.deliveries import TableDeliveries, parse_loan_records
from loanbook.sources.large_csv import read_extract
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import materialize
from loanbook.warehouse.build import write_fact_table
from tests.builders import to_csv_bytes, make_loan

# Maximum shuffle count for each query that scans the extract once. Shuffles after the first
# move only aggregated rows.
SINGLE_SCAN_QUERIES = {
    "loan_bands": 0,
    "loan_loss_waterfall": 0,
    "loan_populations": 0,
    "score_open_loans": 0,
    "data_quality_summary": 1,
    "executive_summary": 1,
    "population_funnel": 1,
    "vintage_performance": 1,
    "credit_economics_summary": 1,
    "segment_economics": 1,
    "open_book_summary": 1,
    "approx_loan_quantiles": 1,
    "segment_performance": 2,
    "segment_drilldown": 2,
    "open_book_segments": 2,
    "grade_risk_benchmark": 2,
    "column_parse_profile": 2,
    "observation_month_audit": 2,
    "vintage_loss_curves": 2,
    "remaining_life_pd": 2,
    "cohort_cash_yield": 2,
    "maturity_cutoff_sweep": 3,
    "bootstrap_grade_uncertainty": 3,
}


def physical_plan(df):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def steps(df):
    """Return the physical plan's operator names, from the first scan to the root."""
    return re.findall(r"^\(\d+\) (\w+(?: parquet)?)", physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(("name", "shuffles"), SINGLE_SCAN_QUERIES.items())
def test_plan_has_single_scan_bounded_shuffles_and_no_python_udfs(
    spark, sample_dir, name, shuffles
):
    operators = steps(QUERIES[name](spark, sample_dir))
    assert operators.count("Scan parquet") == 1
    assert operators.count("Exchange") <= shuffles
    assert not [
        op for op in operators if re.search("Python|Pandas|Cartesian|NestedLoop", op)
    ]
    if shuffles:
        assert "Aggregate" in operators[operators.index("Exchange") - 1]


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = physical_plan(QUERIES["executive_summary"](spark, sample_dir))
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "funded_amnt",
        "term",
        "issue_d",
        "loan_status",
    }


@pytest.mark.parametrize(
    "name", ["executive_summary", "vintage_loss_curves", "remaining_life_pd"]
)
def test_population_filters_do_not_reparse_raw_columns(spark, sample_dir, name):
    filters = re.findall(
        r"Condition : (.*)", physical_plan(QUERIES[name](spark, sample_dir))
    )
    assert filters and not any(
        re.search(r"issue_d#|funded_amnt#", condition) for condition in filters
    )


def test_mart_population_filter_is_pushed_down_to_fact_table(
    spark, sample_dir, tmp_path
):
    fact = write_fact_table(read_table(spark, sample_dir, "raw_loans"), str(tmp_path))
    pushed_filters = re.search(
        r"PushedFilters: (.*)", physical_plan(executive_summary(fact))
    )[1]
    assert "EqualTo(is_model_eligible,true)" in pushed_filters


def test_fact_row_numbering_avoids_sort_and_shuffle(spark, sample_dir):
    operators = steps(fact_loan(read_table(spark, sample_dir, "raw_loans")))
    assert not {"Sort", "Window", "Exchange"} & set(operators)


@pytest.mark.parametrize("name", ["delinquent_watchlist", "status_roll_rates"])
def test_window_group_limit_reduces_skew_before_shuffle(spark, sample_dir, name):
    operators = steps(QUERIES[name](spark, sample_dir))
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"


def test_remaining_life_loss_uses_single_materialized_aggregate(
    spark, sample_dir, monkeypatch
):
    materialized_plans = []

    def materialize_spy(df):
        materialized_plans.append(steps(df))
        return materialize(df)

    monkeypatch.setattr(seasoning, "materialize", materialize_spy)
    assert "Scan parquet" not in steps(
        QUERIES["remaining_life_expected_loss"](spark, sample_dir)
    )
    assert [
        (plan.count("Scan parquet"), plan.count("Exchange"))
        for plan in materialized_plans
    ] == [(1, 1)]


def test_wide_tables_are_scanned_once(spark, sample_dir):
    deliveries = TableDeliveries(read_table(spark, sample_dir, "source_files"))
    for df in (
        deliveries.entries(),
        deliveries.entries(deliveries.describe()),
        parse_loan_records(deliveries.files),
    ):
        assert steps(df).count("Scan parquet") == 1 and "Exchange" not in steps(df)
    validation_plan = steps(
        validate_updates(read_table(spark, sample_dir, "loan_updates"))
    )
    assert (
        validation_plan.count("Scan parquet"),
        validation_plan.count("Exchange"),
    ) == (1, 1)


def test_large_extract_is_parsed_in_one_pass_without_downstream_shuffle(
    spark, tmp_path
):
    (tmp_path / "loans.csv").write_bytes(
        to_csv_bytes([make_loan(purpose="two\nlines")])
    )
    operators = steps(read_extract(spark, [str(tmp_path)]))
    assert operators.count("MapInArrow") == 1
    assert "Exchange" not in operators[operators.index("MapInArrow") :]
