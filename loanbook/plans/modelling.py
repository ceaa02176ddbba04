"""Queries that train probability of default (PD) models and run out-of-time validation."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.models import evaluation, training
from loanbook.models.features import labelled_examples
from loanbook.models.grade_model import GradeModel
from loanbook.operators import drift
from loanbook.operators.benchmark import grade_risk_benchmark
from loanbook.operators.populations import is_graded
from loanbook.plans.inputs import read_loans, read_scenarios
from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.sources.tables import read_table
from loanbook.storage.scratch import make_scratch_folder


def _create_model_run(
    spark: SparkSession, data_dir: str, settings: Settings
) -> training.ModelRun:
    records = read_table(spark, data_dir, "raw_loans")
    return training.ModelRun(
        records, make_scratch_folder(spark, "models"), settings.policy
    )


def benchmark_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit grade PDs on early vintages and evaluate discrimination and calibration by vintage."""
    examples = labelled_examples(read_loans(spark, data_dir, settings)).filter(
        is_graded()
    )
    scores = (
        GradeModel.fit(examples, settings.policy).score(examples).dropna(subset="pd")
    )
    return evaluation.score_quality(scores, ["issue_year"])


def population_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure drift in borrower mix between the training period and each later vintage."""
    return drift.population_drift(read_loans(spark, data_dir, settings))


def pd_logistic_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each matured loan's PD with a logistic model trained on early vintages."""
    return (
        _create_model_run(spark, data_dir, settings)
        .scores("logistic")
        .drop("issue_year")
    )


def pd_logistic_coefficients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the logistic model's coefficient and odds ratio for each feature."""
    return _create_model_run(spark, data_dir, settings).logistic.coefficient_table(
        spark
    )


def pd_tree_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each matured loan's PD with the random forest challenger model."""
    return (
        _create_model_run(spark, data_dir, settings).scores("tree").drop("issue_year")
    )


def pd_calibrated_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return out-of-time logistic PDs before and after calibration on the validation year."""
    scores, _ = _create_model_run(spark, data_dir, settings).calibrate()
    return scores.drop("issue_year")


def pd_calibration_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the Brier score and calibration gap by period, before and after calibration."""
    _, report = _create_model_run(spark, data_dir, settings).calibrate()
    return report


def pd_reliability_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare predicted and observed defaults by PD band and report the calibration error."""
    scores, _ = _create_model_run(spark, data_dir, settings).calibrate()
    return evaluation.reliability_table(scores)


def model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the grade benchmark, logistic model and random forest in each period."""
    return _create_model_run(spark, data_dir, settings).compare()


def risk_decile_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the logistic model's default capture and lift by risk decile on the test set."""
    return evaluation.risk_decile_lift(
        _create_model_run(spark, data_dir, settings).scores()
    )


def review_capacity_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive score thresholds for fixed manual review capacities and evaluate them out of time."""
    return evaluation.review_capacity_thresholds(
        _create_model_run(spark, data_dir, settings).scores()
    )


def threshold_yearly_monitoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report capacity breaches and default capture for each review threshold by vintage."""
    return evaluation.threshold_monitoring(
        _create_model_run(spark, data_dir, settings).scores()
    )


def model_yearly_monitoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the logistic model's calibration, discrimination and score drift by vintage."""
    return evaluation.yearly_monitoring(
        _create_model_run(spark, data_dir, settings).scores()
    )


def model_expected_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute stressed expected loss using borrower-level PDs instead of grade benchmark PDs."""
    return training.model_expected_loss(
        _create_model_run(spark, data_dir, settings).score_open_book(),
        grade_risk_benchmark(read_loans(spark, data_dir, settings), settings.policy),
        read_scenarios(spark, data_dir, settings),
    )
