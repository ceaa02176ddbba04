"""Audit sampling and bootstrap standard errors.

Sampling uses a seeded hash of each record's key instead of a random number generator, so results
are deterministic across reruns, repartitioning and executor failures.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import total_over
from loanbook.functions.columns import clamp, alias_columns
from loanbook.functions.rates import safe_rate
from loanbook.operators.joins import broadcast_if_small, join_null_safe
from loanbook.operators.ordering import rank_at_percentile
from loanbook.operators.populations import benchmark_loans, matured_loans

# Hash values are counted in 2^12 equal-width buckets.
_RANGE_BITS = 12


def audit_sample(
    loans: DataFrame,
    percent: int = 10,
    min_loans: int = 200,
    key_col: str = "source_pos",
    seed: int = 0,
) -> DataFrame:
    """Draw an exact-size random sample of matured loans, stratified by grade, with sample weights.

    The loans with the lowest key hashes are selected. Counting hashes per bucket first identifies
    the buckets that contain sampled loans, so only those are sorted, each independently.
    """
    candidates = (
        matured_loans(loans)
        .withColumn("_ticket", F.xxhash64(key_col, F.lit(seed)))
        .withColumn("_range", F.shiftright("_ticket", 64 - _RANGE_BITS))
    )
    grade_size = total_over("count", "grade")
    bucket_offset = F.sum("count").over(
        Window.partitionBy("grade").orderBy("_range")
    ) - F.col("count")
    sample_size = clamp(rank_at_percentile(grade_size, percent), min_loans, grade_size)
    selected_buckets = (
        candidates.groupBy("grade", "_range")
        .count()
        .select(
            "grade",
            "_range",
            *alias_columns(
                _ahead=bucket_offset, grade_loans=grade_size, _quota=sample_size
            ),
        )
        .filter(F.col("_ahead") < F.col("_quota"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("grade", "_range").orderBy("_ticket", key_col)
    )
    return (
        join_null_safe(
            candidates, broadcast_if_small(selected_buckets), ["grade", "_range"]
        )
        .withColumn("_place", F.col("_ahead") + rank_in_bucket)
        .filter(F.col("_place") <= F.col("_quota"))
        .select(
            *loans.columns,
            "grade_loans",
            (F.col("grade_loans") / F.col("_quota")).alias("sample_weight"),
        )
    )


def sampled_default_rates(sample: DataFrame) -> DataFrame:
    """Estimate each grade's default rate from an :func:`audit_sample`."""
    return sample.groupBy("grade").agg(
        *alias_columns(
            loans=F.max("grade_loans"),
            sampled_loans=F.count("*"),
            sample_weight=F.max("sample_weight"),
            estimated_default_rate=F.count_if("is_default_strict") / F.count("*"),
        )
    )


def bootstrap_grade_uncertainty(
    loans: DataFrame,
    num_resamples: int = 256,
    key_col: str = "source_pos",
    seed: int = 0,
) -> DataFrame:
    """Estimate standard errors of each grade's default and loss rates with a Poisson bootstrap.

    Each resample includes each loan a Poisson(1) number of times, which approximates a full-size
    sample of the grade with replacement. Draws are summed map-side, so only totals are shuffled.
    """
    is_original = F.col("resample") == 0
    draws = _poisson_draw(F.xxhash64("ticket", "resample"))
    loan_cols = alias_columns(
        ticket=F.xxhash64(key_col, F.lit(seed)),
        defaults=F.col("is_default_strict").cast("int"),
        funded="funded_amount",
        loss="net_credit_loss",
    )

    def weighted_sum(measure: str) -> Column:
        return F.sum(F.col("draws") * F.col(measure))

    rates = {
        "default_rate": safe_rate(weighted_sum("defaults"), F.sum("draws")),
        "loss_rate": safe_rate(weighted_sum("loss"), weighted_sum("funded")),
    }
    return (
        benchmark_loans(loans)
        .select("grade", *loan_cols)
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("draws", F.when(is_original, 1).otherwise(draws))
        .groupBy("grade", "resample")
        .agg(*alias_columns(rates, loans=F.sum("draws")))
        .groupBy("grade")
        .agg(
            *[
                F.max(F.when(is_original, F.col(name))).alias(name)
                for name in ("loans", *rates)
            ],
            *[
                F.stddev(F.when(~is_original, F.col(name))).alias(f"{name}_se")
                for name in rates
            ],
        )
    )


def _poisson_draw(hash_value: Column, max_count: int = 12) -> Column:
    """Convert a uniform 64-bit hash to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(max_count))
    thresholds = [int((probability - 0.5) * 2**64) for probability in cdf]
    draw = F.when(hash_value < thresholds[0], 0)
    for count in range(1, max_count):
        draw = draw.when(hash_value < thresholds[count], count)
    return draw.otherwise(max_count)
