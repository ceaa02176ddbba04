"""Test the numerical solver queries against brute-force, loan-level reference implementations."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from loanbook.operators.economics import cohort_cash_yield
from loanbook.operators.migration import (
    monthly_transitions,
    roll_rate_lifetime_charge_off,
)
from loanbook.operators.versions import union_versions
from loanbook.plans import history, losses, segments, servicing
from loanbook.policy import CHARGED_OFF, REPAID, STANDARD_POLICY
from tests.builders import (
    make_classified_loans,
    make_dataframe,
    make_loan,
    update,
    write_tables,
)
from tests.compare import index_by_key, group_rows, run_sql_query


def test_discounted_receipts_equal_cohort_funded_amount(spark, data_dir):
    loans = [
        row
        for row in run_sql_query(data_dir, "loans")
        if row["matured"] and row["grade"] is not None and row["funded_amnt"] > 0
    ]
    cohorts = group_rows(loans, "issue_year", "grade", "term")
    yields_df = history.cohort_cash_yield(spark, data_dir)
    result = index_by_key(yields_df, "issue_year", "grade", "term_months")
    assert result.keys() == cohorts.keys()
    for key, cohort_loans in cohorts.items():
        row, funded = result[key], sum(loan["funded_amnt"] for loan in cohort_loans)
        received = sum(max(loan["receipts"], 0) for loan in cohort_loans)
        assert row[3:6] == approx((len(cohort_loans), funded, received))
        if not received:
            assert row.annual_growth_factor is None
            continue
        present_value = 0
        for loan in cohort_loans:
            months_paid = (
                loan["term"] if loan["months_paid"] is None else loan["months_paid"]
            )
            months = np.arange(1, min(max(months_paid, 1), 120) + 1)
            discount_factor = np.mean(row.annual_growth_factor ** (-months / 12))
            present_value += max(loan["receipts"], 0) * discount_factor
        assert present_value == approx(funded, rel=1e-9)


def test_cash_yield_edge_cases(spark):
    records = [
        make_loan(grade="even", total_pymnt=1_000),
        make_loan(grade="nothing", total_pymnt=0),
        make_loan(grade="month", total_pymnt=1_100, last_pymnt_d="Jan-2012"),
        make_loan(grade="crumbs", total_pymnt=0.01, last_pymnt_d="Apr-2012"),
        make_loan(grade="crumbs", total_pymnt=0, last_pymnt_d="Apr-2030"),
    ]
    yields_df = cohort_cash_yield(make_classified_loans(spark, records))
    growth_factors = dict(yields_df.select("grade", "annual_growth_factor").collect())
    assert (growth_factors.pop("EVEN"), growth_factors.pop("NOTHING")) == (1, None)
    assert growth_factors == approx(
        {"MONTH": 1.1**12, "CRUMBS": 5e-6**12}, rel=1e-9, abs=0
    )


def test_raking_matches_reweighting_loan_by_loan(spark, data_dir):
    margins = ("grade", "term", "dti_band")
    loans = [
        row
        for row in run_sql_query(data_dir, "loans")
        if None not in map(row.get, margins)
    ]
    matured = [row for row in loans if row["matured"]]
    values = {margin: np.array([row[margin] for row in matured]) for margin in margins}
    levels = {margin: set(values[margin]) for margin in margins}
    target = [
        row
        for row in loans
        if row["owing"] and all(row[m] in levels[m] for m in margins)
    ]
    target_counts = {
        margin: Counter(row[margin] for row in target) for margin in margins
    }
    weights = np.ones(len(matured))
    for margin in margins * 50:
        for level in levels[margin]:
            mask = values[margin] == level
            if total_weight := weights[mask].sum():
                weights[mask] *= target_counts[margin][level] / total_weight

    result = index_by_key(
        history.raked_default_rate(spark, data_dir), "grade", "term_months", "dti_band"
    )
    cells = group_rows(
        [{**row, "weight": weight} for row, weight in zip(matured, weights)], *margins
    )
    rate = np.average([row["bad"] for row in matured], weights=weights)
    assert result.keys() == cells.keys()
    for key, cell_loans in cells.items():
        defaults = sum(loan["bad"] for loan in cell_loans)
        assert result[key][3:] == approx(
            (len(cell_loans), defaults, cell_loans[0]["weight"], rate)
        )


def test_reverse_stress_matches_bisection(spark, data_dir):
    scored_loans = group_rows(run_sql_query(data_dir, "scored_loans"), "scenario_key")[
        "baseline"
    ]
    result = index_by_key(
        losses.reverse_stress_multiplier(spark, data_dir), "state", "target_percent"
    )
    loans_by_state = group_rows(scored_loans, "addr_state")
    assert len(result) == 6 * len(loans_by_state)
    for (state, percent), row in result.items():
        pd, lgd, balance, is_default = (
            np.array([loan[name] for loan in loans_by_state[state]])
            for name in ("benchmark_pd", "lgd", "out_prncp", "bad")
        )

        def compute_loss_rate(multiplier):
            stressed_pd = np.where(is_default, 1, np.minimum(pd * multiplier, 1))
            return np.average(stressed_pd * lgd, weights=balance)

        low, high = 0.0, 1e6
        for _ in range(70):
            mid = (low + high) / 2
            low, high = (
                (low, mid) if compute_loss_rate(mid) >= percent / 100 else (mid, high)
            )
        assert row.baseline_loss_rate == approx(compute_loss_rate(1))
        is_reachable = compute_loss_rate(high) >= percent / 100
        assert row.required_multiplier == (
            approx(high, abs=1e-9) if is_reachable else None
        )


def test_lifetime_charge_off_matches_transition_matrix_powers(spark, data_dir):
    states = [*STANDARD_POLICY.open_statuses, "lost", "repaid"]
    absorbing_states = {
        **dict.fromkeys(CHARGED_OFF, "lost"),
        **dict.fromkeys(REPAID, "repaid"),
    }
    counts = defaultdict(lambda: np.zeros((7, 7)))
    for transition in run_sql_query(data_dir, "loan_moves"):
        target = absorbing_states.get(transition["to_status"], transition["to_status"])
        if transition["grade"] is not None and target in states:
            counts[transition["grade"]][
                states.index(transition["from_status"]), states.index(target)
            ] += 1

    expected = {}
    for grade, matrix in counts.items():
        totals = matrix.sum(axis=1)
        rates = np.array(
            [row / n if n else unit for row, n, unit in zip(matrix, totals, np.eye(7))]
        )
        for origin in np.flatnonzero(totals):
            probabilities = [
                np.linalg.matrix_power(rates, n)[origin, 5] for n in (12, 36, 10**6)
            ]
            expected[grade, states[origin]] = approx(
                (totals[origin], *probabilities), abs=1e-9
            )
    projected_df = servicing.roll_rate_lifetime_charge_off(spark, data_dir)
    result = index_by_key(projected_df, "grade", "from_status")
    assert {key: row[2:] for key, row in result.items()} == expected


def test_absorbing_open_status_has_zero_charge_off_probability(spark):
    extract = [
        make_loan("Current", id=1),
        make_loan("Default", id=2),
        make_loan("Default", id=3),
    ]
    updates = [
        update(1, "2019-04-10", make_loan("Charged Off", id=2)),
        update(2, "2019-04-10", make_loan("In Grace Period", id=3, out_prncp=0)),
    ]
    updates_df = make_dataframe(spark, "loan_updates", updates)
    versions_df = union_versions(
        make_dataframe(spark, "raw_loans", extract), updates_df
    )
    rows = index_by_key(
        roll_rate_lifetime_charge_off(monthly_transitions(versions_df)), "from_status"
    )
    assert {status: row[2:] for status, row in rows.items()} == {
        "Current": (9, 0, 0, 0),
        "Default": (2, 0.5, 0.5, 0.5),
    }


def test_odds_ratios_minimise_the_penalised_likelihood(spark, data_dir):
    columns = {
        name: name for name in ("grade", "term", "purpose", "dti_band", "income_band")
    }
    columns["vintage"] = "issue_year"
    loans = [row for row in run_sql_query(data_dir, "loans") if row["matured"]]
    profiles = [
        {
            (dim, None if row[name] is None else str(row[name]))
            for dim, name in columns.items()
        }
        for row in loans
    ]
    sizes = Counter(segment for profile in profiles for segment in profile)
    by_size = sorted(
        sizes, key=lambda segment: (-sizes[segment], segment[1] is None, segment[1])
    )
    reference_levels = {
        next(segment for segment in by_size if segment[0] == dim) for dim in columns
    }
    features = [segment for segment in sizes if segment not in reference_levels]

    design = np.array(
        [[1, *(segment in profile for segment in features)] for profile in profiles]
    )
    outcome, beta = np.array([row["bad"] for row in loans]), np.zeros(len(features) + 1)
    for _ in range(25):
        pd = 1 / (1 + np.exp(-design @ beta))
        hessian = design.T * (pd * (1 - pd)) @ design + np.eye(len(beta))
        beta -= np.linalg.solve(hessian, design.T @ (pd - outcome) + beta)
    odds_ratios = {segment: math.exp(coef) for segment, coef in zip(features, beta[1:])}

    result = index_by_key(
        segments.adjusted_odds_ratios(spark, data_dir), "segment_type", "segment_value"
    )
    assert {segment: row[2:] for segment, row in result.items()} == {
        segment: (
            size,
            segment in reference_levels,
            approx(odds_ratios.get(segment, 1), rel=1e-9),
        )
        for segment, size in sizes.items()
    }


def test_raking_and_odds_ratios_on_imbalanced_portfolio(
    spark, tmp_path, many_partitions
):
    """Raking cannot converge and hits its iteration limit; the only grade G loan is a default."""
    imbalanced_loans = [
        make_loan(grade="A"),
        make_loan("Charged Off", grade="A", dti=35),
        make_loan(grade="B", term="60 months", purpose=None),
        make_loan("Charged Off", grade="G", purpose=None),
        make_loan("Current", grade="A", dti=35),
        make_loan("Current", grade="B"),
        make_loan("Current", grade="B", term="60 months"),
        make_loan("Current", grade="new"),
    ]
    data_dir = write_tables(tmp_path, raw_loans=imbalanced_loans)
    test_raking_matches_reweighting_loan_by_loan(spark, data_dir)
    test_odds_ratios_minimise_the_penalised_likelihood(spark, data_dir)


@pytest.mark.parametrize(
    "query",
    [
        history.cohort_cash_yield,
        history.raked_default_rate,
        losses.reverse_stress_multiplier,
        servicing.roll_rate_lifetime_charge_off,
        segments.adjusted_odds_ratios,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
