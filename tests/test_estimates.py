"""Check that sketch, sampling and bootstrap estimates stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
from pytest import approx

from loanbook.operators.sampling import audit_sample, bootstrap_grade_uncertainty
from loanbook.plans import history, loans, servicing
from loanbook.plans.inputs import read_loans
from tests.compare import assert_same_rows, index_by_key, group_rows, run_sql_query


def matured_by_grade(data_dir):
    return group_rows(
        [row for row in run_sql_query(data_dir, "loans") if row["matured"]], "grade"
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    result = index_by_key(
        loans.approx_loan_quantiles(spark, data_dir), "state", "measure", "percentile"
    )
    for state, state_loans in group_rows(
        run_sql_query(data_dir, "loans"), "addr_state"
    ).items():
        for measure in ("int_rate", "dti", "annual_inc", "funded_amnt"):
            values = sorted(
                row[measure] for row in state_loans if row[measure] is not None
            )
            for percentile in (1, 10, 25, 50, 75, 90, 99) if values else ():
                row = result.pop((state, measure, percentile))
                min_rank = bisect_left(values, row.value) + 1
                max_rank = bisect_right(values, row.value)
                tolerance = 0.001 * len(values) + 1
                assert row.readable_values == len(values)
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= len(values) * percentile / 100
                    <= max_rank + tolerance
                )
    assert not result


def test_approx_distinct_counts_are_within_tolerance_at_every_grouping_level(
    spark, data_dir
):
    ids_by_group = defaultdict(list)
    for row in run_sql_query(data_dir, "updates"):
        month = row["as_of_date"].replace(day=1)
        state = row["addr_state"]
        group_keys = [
            ("cell", month, state),
            ("month", month, None),
            ("state", None, state),
        ]
        for key in [*group_keys, ("total", None, None)] if row["id"] else []:
            ids_by_group[key] += [row["id"]] * row["deliveries"]
    estimates_df = servicing.approx_distinct_updated_loans(spark, data_dir)
    result = index_by_key(estimates_df, "level", "month_start", "state")
    assert {key: row[3:] for key, row in result.items()} == {
        key: (len(ids), approx(len(set(ids)), rel=0.05, abs=3))
        for key, ids in ids_by_group.items()
    }


def test_empty_feed_returns_grand_total_row(spark, empty_dir):
    rows = servicing.approx_distinct_updated_loans(spark, empty_dir).collect()
    assert rows == [("total", None, None, 0, 0)]


def test_samples_have_exact_size_and_estimate_default_rate(spark, data_dir):
    loans_by_grade = matured_by_grade(data_dir)
    result = index_by_key(history.sampled_default_rates(spark, data_dir), "grade")
    assert result.keys() == loans_by_grade.keys()
    for grade, grade_loans in loans_by_grade.items():
        loan_count = len(grade_loans)
        sample_size = min(loan_count, max(200, math.ceil(loan_count / 10)))
        tolerance = 1e-12 if sample_size == loan_count else 2.5 / math.sqrt(sample_size)
        expected_rate = approx(
            np.mean([row["bad"] for row in grade_loans]), abs=tolerance
        )
        assert result[grade][1:] == (
            loan_count,
            sample_size,
            loan_count / sample_size,
            expected_rate,
        )


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    def draw_sample(df, seed):
        return sorted(audit_sample(df, seed=seed).select("source_pos").collect())

    loans_df = read_loans(spark, sample_dir)
    sample = draw_sample(loans_df, 0)
    assert len(set(sample)) == len(sample)
    assert sample == draw_sample(loans_df.repartition(5), 0)
    assert len(set(sample) & set(draw_sample(loans_df, 1))) < len(sample) / 2


def test_bootstrap_standard_errors_match_analytical_estimates(spark, data_dir):
    loans_by_grade = matured_by_grade(data_dir)
    loans_by_grade.pop(None, None)
    result = index_by_key(history.bootstrap_grade_uncertainty(spark, data_dir), "grade")
    assert result.keys() == loans_by_grade.keys()
    grades_compared = 0
    for grade, grade_loans in loans_by_grade.items():
        is_default, loss, funded = (
            np.array([row[column] for row in grade_loans])
            for column in ("bad", "loss", "funded_amnt")
        )
        row, default_rate, loss_rate = (
            result[grade],
            is_default.mean(),
            loss.sum() / funded.sum(),
        )
        assert row[1:4] == approx((len(grade_loans), default_rate, loss_rate))
        if (loss > 0).sum() >= 30:
            grades_compared += 1
            loss_rate_se = np.linalg.norm(loss - loss_rate * funded) / funded.sum()
            assert row[4:] == approx(
                (
                    math.sqrt(default_rate * (1 - default_rate) / len(grade_loans)),
                    loss_rate_se,
                ),
                rel=0.25,
            )
    assert grades_compared >= 2


def test_bootstrap_is_deterministic(spark, sample_dir):
    loans_df = read_loans(spark, sample_dir)
    repartitioned_result_df = bootstrap_grade_uncertainty(loans_df.repartition(5))
    assert_same_rows(bootstrap_grade_uncertainty(loans_df), repartitioned_result_df)
