"""An interpretable logistic regression default model and its probability calibration.

Both are fitted with Spark ML and applied as plain column expressions.
"""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.columns import clamp, with_split_codegen, alias_columns
from loanbook.models.features import (
    DECIMALS,
    TRAIN,
    VALIDATION,
    FeatureEncoder,
    Outcomes,
    filter_by_period,
)
from loanbook.storage import files

# L2 penalty on standardised coefficients. Divided by loan count, so it only affects small datasets.
_PENALTY_IN_LOANS = 30
# Coefficients converge to about four digits, in half the iterations of Spark's default tolerance.
_TOLERANCE = 1e-4
_MAX_PROBABILITY = 1 - 1e-12


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_odds(probability: Column) -> Column:
    probability = clamp(probability, 1 - _MAX_PROBABILITY, _MAX_PROBABILITY)
    return F.log(probability / (1 - probability))


def _base_log_odds(outcomes: Outcomes) -> float:
    return math.log(outcomes.cautious_rate / (1 - outcomes.cautious_rate))


def _fit_logistic_regression(
    examples: DataFrame, features: Column, reg_param: float
) -> list[float]:
    """Regress ``is_default`` on a feature vector and return the intercept, then coefficients."""
    train = examples.select(
        *alias_columns(features=features, label=F.col("is_default").cast("double"))
    )
    model = LogisticRegression(regParam=reg_param, tol=_TOLERANCE).fit(train)
    return [
        round(float(value), DECIMALS)
        for value in (model.intercept, *model.coefficients)
    ]


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds of default as an intercept plus one coefficient per encoded feature."""

    encoder: FeatureEncoder
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "LogisticModel":
        """Fit on the training period only. The model is intercept-only if a class is missing."""
        train = filter_by_period(examples, TRAIN)
        encoder = FeatureEncoder.fit(train)
        outcomes = Outcomes.count(train)
        if not outcomes.are_mixed:
            return cls(encoder, _base_log_odds(outcomes), {})
        intercept, *weights = _fit_logistic_regression(
            train, encoder.vector(), _PENALTY_IN_LOANS / outcomes.loans
        )
        return cls(encoder, intercept, dict(zip(encoder.columns(), weights)))

    def score(self, loans: DataFrame) -> DataFrame:
        """Add a ``pd`` column. ``loans`` must already have the feature columns."""
        encoded = self.encoder.columns()
        terms = [encoded[name] * weight for name, weight in self.coefficients.items()]
        log_odds = _balanced_sum([F.lit(self.intercept), *terms])
        return loans.withColumns(with_split_codegen({"pd": _sigmoid(log_odds)}))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient and its odds ratio per unit increase."""
        weights = {"intercept": self.intercept, **self.coefficients}
        pairs = F.explode(
            F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
        )
        table = spark.range(1, numPartitions=1).select(
            pairs.alias("feature", "coefficient")
        )
        return table.withColumn("odds_ratio", F.exp("coefficient"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``model.json`` and a ``coefficients`` table into a new folder."""
        self.coefficient_table(spark).write.parquet(f"{folder}/coefficients")
        files.write_text_file(
            spark, f"{folder}/model.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LogisticModel":
        params = json.loads(files.read_text_file(spark, f"{folder}/model.json"))
        return cls(FeatureEncoder(**params.pop("encoder")), **params)


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree to keep the expression shallow with many features."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a linear map from raw to calibrated log-odds, with a non-negative slope."""

    intercept: float = 0.0
    slope: float = 1.0

    @classmethod
    def fit(cls, scores: DataFrame) -> "Calibration":
        """Fit on the validation period only. If it is empty, return the identity calibration."""
        validation = filter_by_period(scores, VALIDATION)
        outcomes = Outcomes.count(validation)
        if not outcomes.loans:
            return cls()
        intercept_only = cls(_base_log_odds(outcomes), 0.0)
        if not outcomes.are_mixed:
            return intercept_only
        fitted = cls(
            *_fit_logistic_regression(
                validation, array_to_vector(F.array(_log_odds(F.col("pd")))), 0.0
            )
        )
        return fitted if fitted.slope > 0 else intercept_only

    def apply(self, scores: DataFrame) -> DataFrame:
        """Rename ``pd`` to ``raw_pd`` and add ``calibrated_pd``."""
        calibrated_pd = raw_pd = F.col("raw_pd")
        if self != Calibration():
            calibrated_pd = _sigmoid(self.intercept + self.slope * _log_odds(raw_pd))
        return scores.withColumnRenamed("pd", "raw_pd").withColumn(
            "calibrated_pd", calibrated_pd
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``calibration.json`` into the folder of the model that it belongs to."""
        files.write_text_file(
            spark, f"{folder}/calibration.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Calibration":
        return cls(
            **json.loads(files.read_text_file(spark, f"{folder}/calibration.json"))
        )
