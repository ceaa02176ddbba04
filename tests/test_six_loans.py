"""Tests for every mart against hand-calculated values for a six-loan portfolio."""

from datetime import date

import pytest
from pytest import approx

from loanbook.operators import (
    economics,
    expected_loss,
    maturity,
    open_book,
    segment_risk,
)
from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.fact import FACT_COLUMNS, fact_loan
from loanbook.operators.quality import data_quality_summary
from loanbook.operators.vintages import vintage_performance
from loanbook.policy import STANDARD_SCENARIOS, Policy
from loanbook.storage.scratch import materialize
from tests.builders import make_dataframe, make_six_loans
from tests.compare import index_by_key


@pytest.fixture(scope="module")
def fact(spark):
    return materialize(fact_loan(make_dataframe(spark, "raw_loans", make_six_loans())))


def column(fact, name):
    return [row[name] for row in fact.orderBy("source_row_number").collect()]


def test_fact_schema_and_derived_columns(fact):
    assert fact.columns == FACT_COLUMNS and len(FACT_COLUMNS) == 44
    assert column(fact, "months_on_book") == [87, 70, 63, 15, 73, 87]
    assert column(fact, "remaining_contract_months") == [0, 0, 0, 21, 0, 0]
    assert column(fact, "is_contractually_mature") == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]
    assert column(fact, "net_credit_loss") == [0, 8_600, 0, 0, 0, 0]
    assert column(fact, "net_cash_return") == [
        1_200,
        -7_050,
        4_000,
        -7_000,
        -5_500,
        -12_000,
    ]


def test_data_quality(fact):
    assert [row.value for row in data_quality_summary(fact).collect()] == [
        6,
        6,
        6,
        6,
        4,
        3,
        3,
        1,
    ]


def test_executive_summary(fact):
    expected = (
        4,
        3,
        70_000,
        50_000,
        2,
        2,
        1 / 2,
        2 / 3,
        4 / 7,
        4 / 5,
        3 / 4,
        100 / 6,
        1 / 3,
    )
    assert tuple(maturity.executive_summary(fact).first()) == approx(expected)


def test_vintage_without_defaults_has_null_exposure_default_rate(fact):
    rows = index_by_key(vintage_performance(fact), "population_scope", "issue_year")
    assert len(rows) == 5
    assert rows["fully_matured", 2012][2:] == approx((2, 35_000, 1, 1 / 2, 5 / 7))
    assert rows["resolved", 2014][2:] == (1, 20_000, 0, 0, None)


def test_credit_economics(fact):
    row = economics.credit_economics_summary(fact).first()
    assert (row.funded_exposure, row.interest_received, row.net_credit_loss) == (
        50e3,
        5700,
        8600,
    )
    ratios = (400 / 9_000, 43 / 45, 0.172, 0.114, 8_600 / 5_700, -0.058, -0.357, 0.643)
    assert row[-8:] == approx(ratios)
    assert economics.segment_economics(fact).count() == 7


def test_open_book(fact):
    expected = (3, 29_000, 1, 8_000, 1, 6_000, 1, 15_000, 6 / 29, 499 / 29, 1_863 / 29)
    assert tuple(open_book.open_book_summary(fact).first()) == approx(expected)


def test_benchmarks_shrink_toward_portfolio_average(fact):
    rows = index_by_key(grade_risk_benchmark(fact), "grade")
    assert {grade: row.benchmark_pd for grade, row in rows.items()} == approx(
        {"A": 200 / 303, "B": 2 / 3, "C": 203 / 303, "D": 2 / 3, "E": 203 / 303}
    )
    assert [row.benchmark_lgd for row in rows.values()] == approx([43 / 45] * 5)


def test_expected_loss(fact):
    pools = expected_loss.score_pools(
        fact, grade_risk_benchmark(fact), STANDARD_SCENARIOS
    )
    rows = index_by_key(expected_loss.expected_loss_summary(pools), "scenario_key")
    assert {key: row.expected_loss for key, row in rows.items()} == approx(
        {"baseline": 23_270.7737, "moderate": 25_505.1338, "severe": 27_711.1111}
    )
    assert {(row.loans, row.exposure_at_default) for row in rows.values()} == {
        (3, 29_000)
    }
    assert rows["baseline"].expected_loss_change == 0
    assert rows["severe"].exposure_weighted_pd == 1
    assert expected_loss.expected_loss_scenarios(pools).count() == 9


def test_risk_concentration_and_spreads(fact):
    segments = segment_risk.segment_performance(fact)
    tail = segment_risk.tail_concentration(fact).first()
    assert (tail.tail_loans, tail.exposure_share, tail.default_share) == (1, 0.5, 0.5)
    top_contributor = segment_risk.top_default_contributor(segments).collect()
    assert top_contributor == [("debt_consolidation", 1, 0.8)]

    spreads = index_by_key(
        segment_risk.segment_risk_spread(segments, min_loans=1), "segment_type"
    )
    assert spreads["grade"][1:] == ("A", 1, 0, "E", 1, 1, 100, 0)
    assert segment_risk.segment_risk_spread(segments).isEmpty()
    assert open_book.delinquency_spread(
        open_book.open_book_segments(fact), min_loans=1
    ).isEmpty()


def test_custom_policy_changes_populations(spark):
    policy = Policy(
        snapshot_date=date(2019, 1, 1),
        source_observation_date=date(2019, 6, 15),
        default_statuses=("Charged Off", "Late (31-120 days)"),
    )
    fact = fact_loan(make_dataframe(spark, "raw_loans", make_six_loans()), policy)
    row = maturity.executive_summary(fact).first()
    assert (row.matured_loans, row.matured_exposure, row.matured_defaults) == (
        4,
        53_000,
        2,
    )
    assert column(fact, "months_on_book")[3] == 17
