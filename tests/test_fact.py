"""Tests for fact table edge cases and their effect on benchmarks and scores."""

import pytest

from loanbook.errors import InvalidSource
from loanbook.operators import expected_loss
from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.fact import WATERFALL_COLUMNS, fact_loan, is_cash_break
from loanbook.operators.populations import loan_populations
from loanbook.policy import STANDARD_SCENARIOS, Policy
from tests.builders import make_classified_loans, make_dataframe, make_loan
from tests.compare import index_by_key


def test_blank_id_falls_back_to_row_number(spark):
    records = [make_loan(id=" 007 "), make_loan(id="007"), make_loan(id="  "), {}]
    fact = fact_loan(make_dataframe(spark, "raw_loans", records))
    ids = dict(fact.select("source_row_number", "loan_id").collect())
    assert ids == {1: "007", 2: "007", 3: "row-3", 4: "row-4"}


def test_missing_columns_raise_and_extra_columns_are_ignored(spark):
    raw_df = make_dataframe(spark, "raw_loans", [make_loan()])
    with pytest.raises(InvalidSource, match="dti, grade"):
        fact_loan(raw_df.drop("grade", "dti"))
    assert (
        fact_loan(raw_df.selectExpr("*", "'x' AS state", "1 AS `a.b`")).first().state
        == "AA"
    )


def test_status_flags(spark):
    records = [
        make_loan("Current", out_prncp=0),
        make_loan("current"),
        make_loan(None),
        make_loan(None, out_prncp=0),
    ]
    flags = (
        make_classified_loans(spark, records)
        .select("is_open_book", "is_model_eligible")
        .collect()
    )
    assert flags == [(False, False), (False, False), (None, None), (False, None)]


def test_maturity_cutoff(spark):
    records = [
        make_loan(issue_d="Dec-2015"),
        make_loan(issue_d="Jan-2016"),
        make_loan(term="48 months"),
    ]
    loans = make_classified_loans(spark, records)
    maturity = loans.select("is_contractually_mature", "remaining_contract_months")
    assert maturity.collect() == [(True, 0), (False, 0), (None, 0)]


def test_loss_waterfall(spark):
    records = [
        make_loan("Charged Off", recovered=700),
        make_loan("Charged Off", recovered=10, collection_recovery_fee=25),
        make_loan("Default", recovered=50),
        {},
    ]
    assert make_classified_loans(spark, records).select(
        *WATERFALL_COLUMNS
    ).collect() == [
        (700, 600, 600, 0, 200),
        (0, 600, 0, 600, -515),
        (50, 0, 0, 0, -450),
        (0, 0, 0, 0, 0),
    ]


def test_cash_break_has_two_cent_tolerance(spark):
    totals = ["1100.02", "1099.98", "1100.021", "n/a"]
    loans = make_classified_loans(
        spark, [make_loan(total_pymnt=total) for total in totals]
    )
    assert [row[0] for row in loans.select(is_cash_break()).collect()] == [
        False,
        False,
        True,
        None,
    ]


def test_cash_break_tolerance_holds_for_large_amounts(spark):
    totals = ["50000000.02", "50000000.021", "900000000000.02", "900000000000.03"]
    records = [
        make_loan(principal=int(float(total)), interest=0, total_pymnt=total)
        for total in totals
    ]
    breaks = make_classified_loans(spark, records).select(is_cash_break()).collect()
    assert [row[0] for row in breaks] == [False, True, False, True]


def test_defaulted_loan_with_balance_is_in_every_population(spark):
    rows = loan_populations(
        make_classified_loans(
            spark, [make_loan("Default", grade=" "), make_loan("Sold")]
        )
    ).collect()
    assert {row.population_scope: row.exposure for row in rows} == {
        **dict.fromkeys(["resolved", "fully_matured", "benchmark"], 1_000),
        **dict.fromkeys(["open", "open_graded"], 600),
    }


def test_open_loans_get_pd_1_and_fallback_lgd_without_history(spark):
    loans = make_classified_loans(
        spark, [make_loan("Current"), make_loan("Current", grade=None)]
    )
    lookup = expected_loss.benchmark_lookup(grade_risk_benchmark(loans))
    scores = expected_loss.score_open_loans(loans, lookup, STANDARD_SCENARIOS)
    assert scores.select("scenario_pd", "scenario_lgd").collect() == [(1, 0.6)] * 3


def test_unseen_grade_uses_portfolio_pd_without_smoothing(spark):
    loans = make_classified_loans(
        spark,
        [
            make_loan(),
            make_loan("Charged Off", grade="C"),
            make_loan("Current", grade="H"),
        ],
    )
    rows = index_by_key(
        grade_risk_benchmark(loans, Policy(pd_smoothing_observations=0)), "grade"
    )
    assert {grade: row.benchmark_pd for grade, row in rows.items()} == {
        "B": 0,
        "C": 1,
        "H": 0.5,
    }


def test_loss_summary_is_empty_without_baseline_scenario(spark):
    loans = make_classified_loans(spark, [make_loan("Current")])
    pools = expected_loss.score_pools(
        loans, grade_risk_benchmark(loans), STANDARD_SCENARIOS[1:]
    )
    assert expected_loss.expected_loss_summary(pools).isEmpty()
