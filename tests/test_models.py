"""Tests for PD models: holdout accuracy, data leakage, persistence and exact evaluation metrics."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pytest import approx

from loanbook.errors import InvalidSettings
from loanbook.models import evaluation
from loanbook.models.features import labelled_examples
from loanbook.models.forest import ForestModel
from loanbook.models.logistic import Calibration, LogisticModel
from loanbook.models.training import MODELS, ModelRun, model_expected_loss
from loanbook.plans import losses
from loanbook.plans.inputs import read_scenarios
from loanbook.sources.tables import read_table
from tests.builders import make_classified_loans, make_loan
from tests.compare import index_by_key, group_rows, run_sql_query


def roc_auc(y_score, y_true):
    """Compute ROC AUC by pairwise comparison of defaulted and non-defaulted loans."""
    y_score = np.asarray(y_score)
    y_true = np.asarray(y_true, bool)
    diffs = y_score[y_true][:, None] - y_score[~y_true][None, :]
    return np.mean((diffs > 0) + (diffs == 0) / 2) if diffs.size else None


def quality(scores):
    y_score = scores["pd"].to_numpy()
    y_true = scores["is_default"].to_numpy()
    precisions = [y_true[y_score >= threshold].mean() for threshold in y_score[y_true]]
    return {
        "loans": len(y_true),
        "defaults": y_true.sum(),
        "mean_pd": y_score.mean(),
        "calibration_gap": y_score.mean() - y_true.mean(),
        "brier_score": np.mean((y_score - y_true) ** 2),
        "roc_auc": roc_auc(y_score, y_true),
        "pr_auc": np.mean(precisions) if precisions else None,
    }


def assert_quality_metrics(row, scores):
    expected = {name: value for name, value in quality(scores).items() if name in row}
    assert len(expected) >= 6
    assert {name: row[name] for name in expected} == approx(expected)


@pytest.fixture(scope="module")
def run(spark, sample_dir, tmp_path_factory):
    return ModelRun(
        read_table(spark, sample_dir, "raw_loans"), str(tmp_path_factory.mktemp("run"))
    )


@pytest.fixture(scope="module")
def tied_scores():
    """Return synthetic scores, about a third of them tied, including one year with no defaults."""
    rng = random.Random(0)
    rows = []
    for position in rng.sample(range(10**6), 1_237):
        year = rng.choice([2011, 2013, 2014, 2015, 2016])
        score = (
            0.25 if rng.random() < 1 / 3 else round(rng.betavariate(2, 2017 - year), 2)
        )
        period = "train" if year < 2014 else "validation" if year == 2014 else "test"
        rows.append(
            (position, year, period, year != 2011 and rng.random() < score, score)
        )
    return pd.DataFrame(
        rows, columns=["source_pos", "issue_year", "period", "is_default", "pd"]
    )


@pytest.mark.parametrize(("model", "mean_error"), [("logistic", 0.01), ("tree", 0.03)])
def test_models_outperform_interest_rate_baseline_out_of_time(
    run, sample_dir, model, mean_error
):
    loans = pd.DataFrame(
        [row for row in run_sql_query(sample_dir, "loans") if row["matured"]]
    )
    scores = (
        run.scores(model)
        .toPandas()
        .merge(loans, how="outer", on=["source_pos", "issue_year"])
    )
    assert len(scores) == len(loans)
    assert (
        scores["pd"].between(0, 1).all()
        and (scores["is_default"] == scores["bad"]).all()
    )
    train = scores[scores["issue_year"] <= 2013]
    test = scores[scores["issue_year"] > 2014]
    assert (set(train["period"]), set(test["period"])) == ({"train"}, {"test"})
    assert train["pd"].mean() == approx(train["bad"].mean(), abs=mean_error)
    assert roc_auc(test["pd"], test["bad"]) > roc_auc(
        test["int_rate"].fillna(-1), test["bad"]
    )


@pytest.mark.parametrize("model", ["logistic", "tree"])
def test_post_origination_data_does_not_leak_into_scores(
    spark, run, sample_dir, tmp_path, model
):
    scores = run.scores(model)
    raw_df = read_table(spark, sample_dir, "raw_loans")
    leakage_columns = (
        "id out_prncp total_pymnt total_rec_prncp total_rec_int recoveries last_pymnt_d"
    )
    status = F.when(F.col("period") == "test", "Charged Off").otherwise(
        F.col("loan_status")
    )
    altered_df = (
        raw_df.join(scores.select("source_pos", "period"), "source_pos", "left")
        .withColumns(
            {
                "loan_status": status,
                **dict.fromkeys(leakage_columns.split(), F.lit("1")),
            }
        )
        .withColumn("source_pos", -F.col("source_pos"))
        .repartition(3)
    )
    refit_scores = ModelRun(altered_df, str(tmp_path)).scores(model)
    expected = dict(scores.select("source_pos", "pd").collect())
    assert dict(refit_scores.select(-F.col("source_pos"), "pd").collect()) == expected


@pytest.mark.parametrize(
    ("name", "kind"), [("logistic", LogisticModel), ("tree", ForestModel)]
)
def test_loaded_model_reproduces_scores(spark, run, name, kind):
    fitted = kind.fit(run.examples) if name == "logistic" else run.tree
    run.scores(name)
    loaded = kind.load(spark, f"{run.folder}/{name}")
    before, after = (
        dict(model.score(run.examples).select("source_pos", "pd").collect())
        for model in (fitted, loaded)
    )
    assert before == after


def test_coefficients_are_saved_with_feature_names(spark, run):
    model = run.logistic
    saved = index_by_key(
        spark.read.parquet(f"{run.folder}/logistic/coefficients"), "feature"
    )
    assert set(saved) == {"intercept", *model.coefficients}
    assert saved["rate"].odds_ratio > 1 > saved["log_income"].odds_ratio
    assert "grade=B" in saved


@pytest.mark.parametrize("name", ["logistic", "tree"])
def test_loans_with_missing_or_unseen_feature_values_are_scored(spark, run, name):
    null_features = dict.fromkeys(
        ["int_rate", "dti", "annual_inc", "grade", "earliest_cr_line"]
    )
    records = [
        make_loan(**null_features),
        make_loan(grade="Z", purpose="moon", annual_inc="1e300", int_rate="1e300"),
    ]
    scores = (
        getattr(run, name)
        .score(labelled_examples(make_classified_loans(spark, records)))
        .collect()
    )
    assert [0 < row.pd < 1 for row in scores] == [True, True]


@pytest.mark.parametrize("kind", [LogisticModel, ForestModel])
def test_single_class_training_data_yields_constant_pd(spark, tmp_path, kind):
    examples = labelled_examples(
        make_classified_loans(
            spark, [make_loan(), make_loan(issue_d="Jan-2015", dti=40)]
        )
    )
    kind.fit(examples).save(spark, str(tmp_path))
    scores = kind.load(spark, str(tmp_path)).score(examples)
    assert [row.pd for row in scores.collect()] == approx([0.25, 0.25])


def test_forest_ranks_risk_with_imbalanced_classes(spark):
    def make_loans(rate, num_defaults):
        statuses = ["Charged Off"] * num_defaults + ["Fully Paid"] * (
            200 - num_defaults
        )
        return [
            make_loan(status, int_rate=rate, dti=n * 7 % 90)
            for n, status in enumerate(statuses)
        ]

    examples = labelled_examples(
        make_classified_loans(spark, make_loans(6, 10) + make_loans(20, 60))
    )
    scores = ForestModel.fit(examples).score(examples)
    pd_by_rate = dict(scores.groupBy("rate").avg("pd").collect())
    assert pd_by_rate[20] > pd_by_rate[6] + 0.05


def test_model_run_rejects_non_empty_output_directory(spark, run, sample_dir):
    run.scores()
    with pytest.raises(InvalidSettings, match="not empty"):
        ModelRun(read_table(spark, sample_dir, "raw_loans"), run.folder)


def test_calibration_fits_validation_year_and_preserves_ranking(spark, run):
    calibrated, report = run.calibrate()
    scores = calibrated.toPandas().sort_values("raw_pd")
    assert set(scores["period"]) == {"validation", "test"}
    assert scores["calibrated_pd"].is_monotonic_increasing
    metrics = index_by_key(report, "period", "score")
    for (period, name), row in metrics.items():
        expected = quality(
            scores[scores["period"] == period].rename(columns={name: "pd"})
        )
        assert row[-2:] == approx(
            (expected["brier_score"], expected["calibration_gap"])
        )
    before = metrics["validation", "raw_pd"]
    after = metrics["validation", "calibrated_pd"]
    assert abs(after.calibration_gap) < 1e-4
    assert after.brier_score <= before.brier_score + 0.0005
    assert Calibration.load(spark, f"{run.folder}/logistic") == Calibration.fit(
        run.scores()
    )


def test_calibration_never_reverses_ranking_and_is_noop_without_validation_data(
    spark, tied_scores
):
    scores = spark.createDataFrame(tied_scores)
    assert Calibration.fit(scores.withColumn("pd", 1 - F.col("pd"))).slope == 0
    unchanged = Calibration.fit(scores.where("period = 'test'")).apply(scores)
    assert unchanged.where("raw_pd != calibrated_pd").isEmpty()


def test_model_comparison_matches_saved_scores(spark, run):
    rows = index_by_key(run.compare(), "model", "period")
    assert len(rows) == 9
    for model in MODELS:
        saved_scores = spark.read.parquet(f"{run.folder}/scores/{model}").toPandas()
        for period, scores in saved_scores.groupby("period"):
            assert_quality_metrics(rows[model, period], scores)
    assert rows["logistic", "test"].roc_auc > rows["benchmark", "test"].roc_auc


def test_risk_ranking_outperforms_random_out_of_time(run):
    scores = run.scores()
    assert index_by_key(evaluation.risk_decile_lift(scores), "decile")[1].lift > 1.3
    top_quintile = index_by_key(
        evaluation.review_capacity_thresholds(scores), "capacity_percent"
    )[20]
    assert top_quintile.precision > top_quintile.test_defaults / top_quintile.test_loans
    yearly_metrics = (
        evaluation.yearly_monitoring(scores).where("loans >= 1000").collect()
    )
    assert yearly_metrics and all(row.roc_auc > 0.55 for row in yearly_metrics)


def test_model_expected_loss_aggregates_loan_level_scores(spark, run, sample_dir):
    open_scores = run.score_open_book()
    pd_by_position = dict(open_scores.select("source_pos", "pd").collect())
    benchmark = losses.grade_risk_benchmark(spark, sample_dir)
    result = model_expected_loss(
        open_scores, benchmark, read_scenarios(spark, sample_dir)
    )
    rows = index_by_key(result, "scenario_key", "grade")
    groups = group_rows(
        run_sql_query(sample_dir, "scored_loans"), "scenario_key", "grade"
    )
    assert rows.keys() == groups.keys()
    for key, records in groups.items():
        loans = pd.DataFrame(records)
        stressed_pd = (
            loans["source_pos"].map(pd_by_position) * loans["pd_multiplier"]
        ).clip(upper=1)
        weighted_exposure = loans["out_prncp"] * stressed_pd.where(~loans["bad"], 1)
        exposure = loans["out_prncp"].sum()
        loss = (weighted_exposure * loans["lgd"]).sum()
        expected = (
            len(loans),
            exposure,
            loans["el"].sum(),
            loss,
            weighted_exposure.sum() / exposure,
        )
        assert rows[key][2:] == approx(expected)
        assert len(loans) < 1_000 or 0.5 < loss / loans["el"].sum() < 2


@pytest.mark.usefixtures("many_partitions")
class TestEvaluation:
    @pytest.mark.parametrize("size", [3, 10_000])
    def test_deciles_break_ties_by_source_position(self, spark, tied_scores, size):
        test = tied_scores[tied_scores["period"] == "test"].head(size)
        test = test.sort_values(["pd", "source_pos"], ascending=[False, True])
        deciles = [math.ceil(10 * rank / len(test)) for rank in range(1, len(test) + 1)]
        rows = index_by_key(
            evaluation.risk_decile_lift(spark.createDataFrame(test)), "decile"
        )
        assert sorted(rows) == sorted(set(deciles))
        cumulative_defaults = 0
        for decile, loans in test.groupby(np.array(deciles)):
            labels = loans["is_default"]
            all_labels = test["is_default"]
            cumulative_defaults += labels.sum()
            rates = (
                labels.mean(),
                labels.mean() / all_labels.mean(),
                cumulative_defaults / all_labels.sum(),
            )
            assert rows[decile][1:] == approx(
                (len(labels), labels.sum(), loans["pd"].mean(), *rates)
            )

    def test_thresholds_use_validation_set_and_include_ties(self, spark, tied_scores):
        periods = dict(list(tied_scores.groupby("period")))
        ranked = sorted(periods["validation"]["pd"], reverse=True)
        test = periods["test"]
        scores = spark.createDataFrame(tied_scores)
        thresholds = evaluation.review_capacity_thresholds(scores, (1, 20, 60))
        rows = index_by_key(thresholds, "capacity_percent")
        num_defaults = test["is_default"].sum()
        assert sorted(rows) == [1, 20, 60]
        for percent, row in rows.items():
            capacity = math.ceil(len(ranked) * percent / 100)
            flagged = test["is_default"][test["pd"] >= ranked[capacity - 1]]
            metrics = (
                len(flagged),
                flagged.sum(),
                flagged.mean(),
                flagged.sum() / num_defaults,
            )
            assert row[1:] == approx(
                (capacity, ranked[capacity - 1], len(test), num_defaults, *metrics)
            )
        assert evaluation.review_capacity_thresholds(
            scores.where("period = 'test'")
        ).isEmpty()
        without_test_set = evaluation.review_capacity_thresholds(
            scores.where("period != 'test'")
        )
        assert [row[3:] for row in without_test_set.collect()] == [
            (0, 0, 0, 0, None, None)
        ] * 4

    def test_threshold_monitoring_covers_every_year(self, spark, tied_scores):
        ranked = sorted(
            tied_scores["pd"][tied_scores["period"] == "validation"], reverse=True
        )
        expected = {}
        for (year, period), loans in tied_scores.groupby(["issue_year", "period"]):
            for percent in (1, 60):
                threshold = ranked[math.ceil(len(ranked) * percent / 100) - 1]
                flagged = loans["is_default"][loans["pd"] >= threshold]
                num_defaults = loans["is_default"].sum()
                counts = (
                    len(loans),
                    num_defaults,
                    percent,
                    threshold,
                    len(flagged),
                    flagged.sum(),
                )
                utilization = len(flagged) / (len(loans) * percent / 100)
                rates = (
                    flagged.mean() if len(flagged) else None,
                    flagged.sum() / num_defaults if num_defaults else None,
                )
                expected[year, percent] = approx(
                    (year, period, *counts, utilization, *rates)
                )
        scores = spark.createDataFrame(tied_scores)
        rows = evaluation.threshold_monitoring(scores, (1, 60)).collect()
        assert {
            (row.issue_year, row.capacity_percent): tuple(row) for row in rows
        } == expected
        assert evaluation.threshold_monitoring(
            scores.where("period = 'test'")
        ).isEmpty()

    def test_calibration_error_uses_absolute_gaps(self, spark):
        loans = [(0.25, True), (0.25, False), (0.75, True), (0.75, False), (1.0, True)]
        calibrated = spark.createDataFrame(
            [("test", is_default, raw_pd, 0.6) for raw_pd, is_default in loans],
            "period string, is_default boolean, raw_pd double, calibrated_pd double",
        )
        rows = index_by_key(
            evaluation.reliability_table(calibrated), "score", "band_start"
        )
        assert {key: row[3:] for key, row in rows.items()} == {
            ("raw_pd", 0.25): approx((2, 1, 0.25, 0.5, -0.25, 0.2)),
            ("raw_pd", 0.75): approx((2, 1, 0.75, 0.5, 0.25, 0.2)),
            ("raw_pd", 0.95): approx((1, 1, 1, 1, 0, 0.2)),
            ("calibrated_pd", 0.6): approx((5, 3, 0.6, 0.6, 0, 0)),
        }

    def test_yearly_monitoring(self, spark, tied_scores):
        train = np.sort(tied_scores["pd"][tied_scores["period"] == "train"])
        bin_edges = [
            train[math.ceil(len(train) * decile / 10) - 1] for decile in range(1, 10)
        ]

        def compute_bin_shares(scores):
            counts = np.bincount(
                np.searchsorted(bin_edges, scores, side="right"), minlength=10
            )
            return np.maximum(counts / len(scores), 0.0001)

        yearly_metrics = evaluation.yearly_monitoring(
            spark.createDataFrame(tied_scores)
        )
        rows = index_by_key(yearly_metrics, "issue_year")
        assert len(rows) == 5 and rows[2011].roc_auc is None
        for year, scores in tied_scores.groupby("issue_year"):
            assert_quality_metrics(rows[year], scores)
            current = compute_bin_shares(scores["pd"])
            baseline = compute_bin_shares(train)
            assert rows[year].score_psi == approx(
                np.sum((current - baseline) * np.log(current / baseline))
            )
            assert rows[year].period == scores["period"].iloc[0]
