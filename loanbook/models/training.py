"""Model training run: fit the models on one loan dataset and write the outputs to one folder."""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.errors import InvalidSettings
from loanbook.functions.aggregates import weighted_average
from loanbook.functions.columns import alias_columns
from loanbook.functions.rates import expected_loss, stressed_pd
from loanbook.models.evaluation import calibration_report, score_quality
from loanbook.models.features import (
    OPTIONAL_COLUMNS,
    TRAIN,
    labelled_examples,
    with_features,
)
from loanbook.models.forest import ForestModel
from loanbook.models.grade_model import GradeModel
from loanbook.models.logistic import Calibration, LogisticModel
from loanbook.operators.expected_loss import apply_scenarios, benchmark_lookup
from loanbook.operators.fact import classify_loans
from loanbook.operators.joins import union_by_name
from loanbook.operators.populations import open_loans
from loanbook.policy import STANDARD_POLICY, Policy, Scenario
from loanbook.storage import files
from loanbook.storage.concurrent import run_concurrently

MODELS = ("benchmark", "logistic", "tree")
_LOAN_METADATA_COLUMNS = ("source_pos", "issue_year", "period", "is_default")


def _classify(records: DataFrame, policy: Policy) -> DataFrame:
    optional_columns = [name for name in OPTIONAL_COLUMNS if name in records.columns]
    return classify_loans(records, policy, keep=["source_pos", *optional_columns])


class ModelRun:
    """Lazily fits each model on a raw, string-typed extract that includes ``source_pos``."""

    def __init__(
        self, records: DataFrame, folder: str, policy: Policy = STANDARD_POLICY
    ) -> None:
        self._spark = records.sparkSession
        if files.list_names(self._spark, folder):
            raise InvalidSettings(
                f"{folder} is not empty; each run needs a folder of its own"
            )
        self._loans = _classify(records, policy)
        self._policy = policy
        self.folder = folder

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    @cached_property
    def examples(self) -> DataFrame:
        """The labelled loans, written to Parquet to avoid reparsing on each training pass."""
        return self._store("examples", labelled_examples(self._loans))

    @cached_property
    def logistic(self) -> LogisticModel:
        """The fitted logistic model, saved to and reloaded from the ``logistic`` subfolder."""
        LogisticModel.fit(self.examples).save(self._spark, f"{self.folder}/logistic")
        return LogisticModel.load(self._spark, f"{self.folder}/logistic")

    @cached_property
    def tree(self) -> ForestModel:
        """The fitted challenger model, saved to the ``tree`` subfolder."""
        model = ForestModel.fit(self.examples)
        model.save(self._spark, f"{self.folder}/tree")
        return model

    @cached_property
    def benchmark(self) -> GradeModel:
        return GradeModel.fit(self.examples, self._policy)

    def scores(self, model: str = "logistic") -> DataFrame:
        """Return the ``pd`` predicted for every matured loan by one of ``MODELS``."""
        return (
            getattr(self, model)
            .score(self.examples)
            .select(*_LOAN_METADATA_COLUMNS, "pd")
        )

    def calibrate(self) -> tuple[DataFrame, DataFrame]:
        """Calibrate the logistic model and save the calibration alongside it.

        Returns the loans after the training period with raw and calibrated PD, and the saved
        report comparing errors before and after calibration.
        """
        scores = self.scores("logistic")
        calibration = Calibration.fit(scores)
        calibration.save(self._spark, f"{self.folder}/logistic")
        calibrated = calibration.apply(scores.filter(F.col("period") != TRAIN))
        return calibrated, self._store(
            "calibration_report", calibration_report(calibrated)
        )

    def compare(self) -> DataFrame:
        """Write each model's scores and compute per-period metrics from the written data."""
        spark = self.examples.sparkSession

        def write_scores(model: str) -> DataFrame:
            saved_scores = self._store(f"scores/{model}", self.scores(model))
            return saved_scores.withColumn("model", F.lit(model))

        scores = run_concurrently(
            spark, [partial(write_scores, model) for model in MODELS]
        )
        return score_quality(union_by_name(scores), ["model", "period"]).select(
            "model",
            "period",
            "loans",
            "defaults",
            "roc_auc",
            "pr_auc",
            "brier_score",
            "calibration_gap",
        )

    def score_open_book(self) -> DataFrame:
        """Score every open, graded loan with the saved logistic model and write the results."""
        scored = self.logistic.score(
            with_features(open_loans(self._loans, graded=True))
        )
        exposure = F.col("outstanding_principal").alias("exposure_at_default")
        columns = ("source_pos", "grade", "is_default_strict", exposure, "pd")
        return self._store("open_book_scores", scored.select(*columns))


def score_with_saved_model(
    records: DataFrame, run_folder: str, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return raw and calibrated PD for open loans, using a previous run's logistic model."""
    spark = records.sparkSession
    model_path = f"{run_folder}/logistic"
    features = with_features(open_loans(_classify(records, policy)))
    scored = LogisticModel.load(spark, model_path).score(features)
    columns = (
        "source_pos",
        "loan_id",
        "grade",
        "loan_status",
        "outstanding_principal",
        "pd",
    )
    return Calibration.load(spark, model_path).apply(scored.select(*columns))


def model_expected_loss(
    open_scores: DataFrame, benchmark: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Compare expected loss under loan-level and benchmark PD, by scenario and grade."""
    model_pd = stressed_pd("pd", "pd_multiplier", "is_default_strict")
    measures = alias_columns(
        loans=F.count("*"),
        exposure_at_default=F.sum("exposure_at_default"),
        benchmark_expected_loss=F.sum("expected_loss"),
        model_expected_loss=F.sum(
            expected_loss("exposure_at_default", model_pd, "benchmark_lgd")
        ),
        model_weighted_pd=weighted_average(model_pd, "exposure_at_default"),
    )
    scored = apply_scenarios(
        open_scores.join(benchmark_lookup(benchmark), "grade"), scenarios
    )
    return scored.groupBy("scenario_key", "grade").agg(*measures)
