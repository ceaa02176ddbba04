"""A grade-only baseline that any borrower-level model must outperform."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.rates import safe_rate
from loanbook.models.features import TRAIN, filter_by_period
from loanbook.operators.joins import broadcast_if_small
from loanbook.operators.populations import is_graded
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.storage.scratch import materialize


@dataclass(frozen=True)
class GradeModel:
    """Smoothed default rates by grade. Unseen or null grades fall back to the overall rate."""

    rates: DataFrame
    overall_rate: float | None

    @classmethod
    def fit(cls, examples: DataFrame, policy: Policy = STANDARD_POLICY) -> "GradeModel":
        """Fit on graded loans in the training period. If there are none, all scores are null."""
        count_exprs = alias_columns(
            loans=F.count("*").cast("double"), defaults=F.count_if("is_default")
        )
        graded_loans = filter_by_period(examples, TRAIN).filter(is_graded())
        grade_counts = materialize(graded_loans.groupBy("grade").agg(*count_exprs))
        loans, defaults = grade_counts.agg(
            or_zero(F.sum("loans")), or_zero(F.sum("defaults"))
        ).first()
        prior_weight = policy.pd_smoothing_observations
        # Use a single division so that grades with equal rates tie exactly when ranked.
        smoothed_rate = safe_rate(
            F.col("defaults") * loans + prior_weight * defaults,
            (F.col("loans") + prior_weight) * loans,
        )
        rates = broadcast_if_small(
            grade_counts.select("grade", smoothed_rate.alias("pd"))
        )
        return cls(rates, defaults / loans if loans else None)

    def score(self, loans: DataFrame) -> DataFrame:
        """Add a ``pd`` column by looking up each loan's grade."""
        scored = loans.join(self.rates, "grade", "left")
        return scored.withColumn("pd", F.coalesce("pd", F.lit(self.overall_rate)))
