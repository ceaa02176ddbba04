"""Discrimination and calibration metrics. ``scores`` has ``is_default`` and ``pd`` per loan.

All results are exact. Ranks come from partitioned running totals, which avoids both pairwise loan
comparisons and a single-partition sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, total_over
from loanbook.functions.columns import clamp, alias_columns
from loanbook.functions.rates import safe_rate
from loanbook.models.features import TEST, TRAIN, VALIDATION, filter_by_period, period
from loanbook.operators.drift import population_stability_index
from loanbook.operators.ordering import (
    contains_rank,
    rank_at_percentile,
    running_totals,
)

REVIEW_CAPACITY_PERCENTS = (1, 5, 10, 20)
RELIABILITY_BANDS = 20
_DECILE_PERCENTS = tuple(range(10, 100, 10))


def _outcome_counts() -> list[Column]:
    return alias_columns(loans=F.count("*"), defaults=F.count_if("is_default"))


def score_quality(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute calibration gap, Brier score, ROC-AUC and PR-AUC per group, handling ties exactly."""
    score_counts = scores.groupBy(*group_cols, "pd").agg(*_outcome_counts())
    ranked = running_totals(
        score_counts,
        [F.desc("pd")],
        {"loans": "loans", "defaults": "defaults"},
        group_cols,
    )

    pd = F.col("pd")
    positives = F.col("defaults").cast("double")
    negatives = F.col("loans") - positives
    loans = F.sum("loans")
    defaults = F.sum("defaults")
    mean_pd = F.sum(pd * F.col("loans")) / loans
    concordant_pairs = F.sum(negatives * (F.col("running_defaults") - positives / 2))
    precision = F.col("running_defaults") / F.col("running_loans")
    return ranked.groupBy(*group_cols).agg(
        *alias_columns(
            loans=loans,
            defaults=defaults,
            mean_pd=mean_pd,
            calibration_gap=mean_pd - defaults / loans,
            brier_score=F.sum(positives * (1 - pd) ** 2 + negatives * pd**2) / loans,
            roc_auc=safe_rate(concordant_pairs, F.sum(positives) * F.sum(negatives)),
            pr_auc=safe_rate(F.sum(positives * precision), defaults),
        )
    )


def risk_decile_lift(scores: DataFrame) -> DataFrame:
    """Compute lift and cumulative default capture per decile of test loans, riskiest first."""
    test_scores = filter_by_period(scores, TEST).select(
        "source_pos", "is_default", "pd"
    )
    ranked = running_totals(
        test_scores, [F.desc("pd"), "source_pos"], {"loans": F.lit(1)}
    )
    decile = F.expr("(10 * running_loans + total_loans - 1) div total_loans").cast(
        "int"
    )
    default_rate = F.col("defaults") / F.col("loans")
    total_defaults = total_over("defaults")
    cumulative_defaults = F.sum("defaults").over(Window.orderBy("decile"))
    return (
        ranked.groupBy(decile.alias("decile"))
        .agg(*_outcome_counts(), F.avg("pd").alias("mean_pd"))
        .withColumns(
            {
                "default_rate": default_rate,
                "lift": safe_rate(default_rate, total_defaults / total_over("loans")),
                "cumulative_capture": safe_rate(cumulative_defaults, total_defaults),
            }
        )
    )


def _score_cutoffs(
    scores: DataFrame, order_by: Column, percents: Sequence[int]
) -> list[Row]:
    """Return a row per percentile: the percentile, its rank (rounded up) and the cutoff score."""
    ranked = running_totals(
        scores.groupBy("pd").count(), [order_by], {"count": "count"}
    )
    cutoffs = (
        ranked.withColumn("percent", F.explode(F.lit(list(percents))))
        .withColumn("place", rank_at_percentile("total_count", F.col("percent")))
        .filter(contains_rank("place", "count"))
    )
    return sorted(cutoffs.select("percent", "place", "pd").collect())


def review_capacity_thresholds(
    scores: DataFrame, capacities: Sequence[int] = REVIEW_CAPACITY_PERCENTS
) -> DataFrame:
    """Select a threshold per manual-review capacity on validation and evaluate it on test."""
    row_type = (
        "struct<capacity_percent:int,review_slots:long,threshold:double,"
        "test_loans:long,test_defaults:long,flagged:long,caught:long>"
    )
    rows = [
        F.struct(
            *map(F.lit, cutoff),
            *_outcome_counts(),
            *_flagged_and_captured_counts(cutoff.pd),
        )
        for cutoff in _score_cutoffs(
            filter_by_period(scores, VALIDATION), F.desc("pd"), capacities
        )
    ]
    return (
        filter_by_period(scores, TEST)
        .agg(F.count("*"), F.array(*rows).cast(f"array<{row_type}>").alias("rows"))
        .select(F.inline("rows"))
        .withColumn("precision", safe_rate("caught", "flagged"))
        .withColumn("capture", safe_rate("caught", "test_defaults"))
    )


def threshold_monitoring(
    scores: DataFrame, capacities: Sequence[int] = REVIEW_CAPACITY_PERCENTS
) -> DataFrame:
    """Report review volume and capture per issue year for :func:`review_capacity_thresholds`.

    ``capacity_used`` exceeds 1 when a threshold flags more than its target share of a year's loans.
    """
    row_type = "struct<capacity_percent:int,threshold:double,flagged:long,caught:long>"
    rows = [
        F.struct(
            F.lit(cutoff.percent),
            F.lit(cutoff.pd),
            *_flagged_and_captured_counts(cutoff.pd),
        )
        for cutoff in _score_cutoffs(
            filter_by_period(scores, VALIDATION), F.desc("pd"), capacities
        )
    ]
    rates = {
        "capacity_used": 100
        * F.col("flagged")
        / F.col("loans")
        / F.col("capacity_percent"),
        "precision": safe_rate("caught", "flagged"),
        "capture": safe_rate("caught", "defaults"),
    }
    return (
        scores.groupBy("issue_year", "period")
        .agg(
            *_outcome_counts(), F.array(*rows).cast(f"array<{row_type}>").alias("rows")
        )
        .select("issue_year", "period", "loans", "defaults", F.inline("rows"))
        .withColumns(rates)
    )


def _flagged_and_captured_counts(threshold: float) -> tuple[Column, Column]:
    is_flagged = F.col("pd") >= threshold
    return F.count_if(is_flagged), F.count_if(is_flagged & F.col("is_default"))


def yearly_monitoring(scores: DataFrame) -> DataFrame:
    """Report actual versus predicted defaults, discrimination and score drift per issue year.

    Drift is the population stability index (PSI) over the decile bins of the training scores.
    """
    cutoffs = _score_cutoffs(
        filter_by_period(scores, TRAIN), F.asc("pd"), _DECILE_PERCENTS
    )
    score_bin = sum(
        ((F.col("pd") >= cutoff.pd).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    binned = scores.withColumns(
        {"segment_type": F.lit("score"), "segment_value": score_bin}
    )
    drift = population_stability_index(binned, in_baseline=period() == TRAIN).select(
        "issue_year", "psi"
    )
    return (
        score_quality(scores, ["issue_year"])
        .join(drift, "issue_year")
        .select(
            "issue_year",
            period().alias("period"),
            "loans",
            "defaults",
            safe_rate("defaults", "loans").alias("default_rate"),
            "mean_pd",
            "calibration_gap",
            "brier_score",
            "roc_auc",
            F.col("psi").alias("score_psi"),
        )
    )


def calibration_report(calibrated_scores: DataFrame) -> DataFrame:
    """Compute Brier score and calibration gap for ``raw_pd`` and ``calibrated_pd`` per period."""
    error = F.col("pd") - F.col("is_default").cast("double")
    return (
        _unpivot_scores(calibrated_scores)
        .groupBy("period", "score")
        .agg(
            *_outcome_counts(),
            *alias_columns(brier_score=F.avg(error**2), calibration_gap=F.avg(error)),
        )
    )


def reliability_table(
    calibrated_scores: DataFrame, num_bands: int = RELIABILITY_BANDS
) -> DataFrame:
    """Compare predicted and observed default rates in equal-width bands, per score and period.

    Gaps of opposite sign cancel out in :func:`calibration_report` but not here: a score's
    ``calibration_error`` is the mean absolute gap across its bands, weighted by loan count.
    """
    band_start = clamp(F.floor(F.col("pd") * num_bands), 0, num_bands - 1) / num_bands
    rates = alias_columns(
        mean_pd=F.avg("pd"), default_rate=F.avg(F.col("is_default").cast("double"))
    )
    gap = F.col("mean_pd") - F.col("default_rate")
    calibration_error = total_over(F.abs(gap) * F.col("weight"), "period", "score")
    return (
        _unpivot_scores(calibrated_scores)
        .groupBy("period", "score", band_start.alias("band_start"))
        .agg(*_outcome_counts(), *rates)
        .withColumns(
            {"calibration_gap": gap, "weight": share_of("loans", "period", "score")}
        )
        .withColumn("calibration_error", calibration_error)
        .drop("weight")
    )


def _unpivot_scores(calibrated_scores: DataFrame) -> DataFrame:
    return calibrated_scores.unpivot(
        ["period", "is_default"], ["raw_pd", "calibrated_pd"], "score", "pd"
    )
