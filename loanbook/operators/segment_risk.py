"""Default risk and concentration of matured loans by segment."""

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, total_over
from loanbook.functions.columns import clamp, alias_columns, or_zero
from loanbook.functions.rates import percentage_point_change, safe_rate
from loanbook.operators.populations import (
    default_measures,
    matured_loans,
    outcome_counts,
)
from loanbook.operators.segments import (
    RISK_SEGMENTS,
    SEGMENT_KEYS,
    aggregate_by_segment,
    segment_value,
    unpivot_segments,
    drop_null_segments,
)
from loanbook.policy import HIGH_RISK_GRADES

MIN_SEGMENT_LOANS = 1_000
COMPARED_SEGMENTS = ("grade", "interest_rate_band", "dti_band", "term", "purpose")
MIX_ADJUSTED_SEGMENTS = ("purpose", "term", "state", "dti_band", "income_band")


def _segment_measures() -> dict[str, Column]:
    measures = default_measures()
    return {
        name: measures[name]
        for name in ("loans", "exposure", "defaults", "default_rate")
    }


def _pooled_default_rate(*partition_keys: str) -> Column:
    return safe_rate(
        total_over("defaults", *partition_keys), total_over("loans", *partition_keys)
    )


def _portfolio_comparison_columns(*partition_keys: str) -> dict[str, Column]:
    """Compare each segment with its window partition, which covers the whole portfolio."""
    portfolio_rate = _pooled_default_rate(*partition_keys)
    return {
        "exposure_share": share_of("exposure", *partition_keys),
        "default_contribution": share_of("defaults", *partition_keys),
        "vs_portfolio_pp": percentage_point_change(portfolio_rate, "default_rate"),
        "risk_multiple": safe_rate("default_rate", portfolio_rate),
    }


def segment_performance(
    loans: DataFrame, segment_types: Sequence[str] = RISK_SEGMENTS
) -> DataFrame:
    """Compute default risk and concentration per segment.

    Null segments are dropped but still count toward the portfolio, so shares may sum to under 1.
    """
    segments = aggregate_by_segment(
        matured_loans(loans), segment_types, _segment_measures()
    )
    return drop_null_segments(
        segments.withColumns(_portfolio_comparison_columns("segment_type"))
    )


def segment_drilldown(
    loans: DataFrame, segment_types: Sequence[str] = RISK_SEGMENTS
) -> DataFrame:
    """Cross-tabulate default risk for every pair of segment types."""
    segmented = matured_loans(loans).select(
        "funded_amount",
        "is_default_strict",
        *[
            segment_value(segment_type).alias(segment_type)
            for segment_type in segment_types
        ],
    )
    type_pairs = list(combinations(sorted(segment_types), 2))
    cells = [
        F.struct(
            *alias_columns(
                table=F.lit(pair_index), first_value=first, second_value=second
            )
        )
        for pair_index, (first, second) in enumerate(type_pairs)
    ]
    measures = _segment_measures()
    comparisons = _portfolio_comparison_columns("table")
    del comparisons["vs_portfolio_pp"]
    first_type, second_type = (
        F.lit(list(types))[F.col("table")] for types in zip(*type_pairs)
    )
    return (
        segmented.select(
            "funded_amount", "is_default_strict", F.inline(F.array(*cells))
        )
        .groupBy("table", "first_value", "second_value")
        .agg(*alias_columns(measures))
        .select(
            first_type.alias("first_type"),
            "first_value",
            second_type.alias("second_type"),
            "second_value",
            *measures,
            *alias_columns(comparisons),
        )
        .dropna(subset=["first_value", "second_value"])
    )


def mix_adjusted_default_rates(
    loans: DataFrame, segment_types: Sequence[str] = MIX_ADJUSTED_SEGMENTS
) -> DataFrame:
    """Compare each segment's observed defaults with those expected from its vintage and grade mix."""
    mix_keys = ("issue_year", "grade")
    cells = unpivot_segments(matured_loans(loans), segment_types).groupBy(
        *SEGMENT_KEYS, *mix_keys
    )
    expected_defaults = F.col("loans") * _pooled_default_rate("segment_type", *mix_keys)
    segments = (
        cells.agg(*outcome_counts())
        .withColumn("expected_defaults", expected_defaults)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("loans", "defaults", "expected_defaults")
            ]
        )
    )
    ratio = safe_rate("defaults", "expected_defaults")
    adjusted_columns = {
        "observed_to_expected": ratio,
        "adjusted_default_rate": ratio * _pooled_default_rate("segment_type"),
    }
    return drop_null_segments(segments.withColumns(adjusted_columns))


def segment_extremes(
    segments: DataFrame, rate_column: str, min_loans: int
) -> DataFrame:
    """Return the segments with the lowest and highest rate for each segment type.

    A segment is eligible if it has a non-null rate and at least ``min_loans`` loans. Types with
    fewer than two eligible segments are dropped.
    """
    eligible = segments.filter(
        (F.col("loans") >= min_loans) & F.col(rate_column).isNotNull()
    )
    sort_key = F.struct(
        *alias_columns(rate=rate_column, segment="segment_value", loans="loans")
    )
    extremes = {"low": F.min(sort_key), "high": F.max(sort_key)}
    fields = ("segment", "loans", "rate")
    return (
        eligible.groupBy("segment_type")
        .agg(F.count("*").alias("segments"), *alias_columns(extremes))
        .filter(F.col("segments") >= 2)
        .select(
            "segment_type",
            *[
                F.col(name)[field].alias(f"{name}_{field}")
                for name in extremes
                for field in fields
            ],
        )
    )


def segment_risk_spread(
    segments: DataFrame, min_loans: int = MIN_SEGMENT_LOANS
) -> DataFrame:
    """Compare the lowest and highest default rates per type in :func:`segment_performance`.

    ``risk_multiple`` is 0 when the lowest-risk segment has no defaults.
    """
    compared = segments.filter(F.col("segment_type").isin(*COMPARED_SEGMENTS))
    return segment_extremes(compared, "default_rate", min_loans).withColumns(
        {
            "gap_pp": percentage_point_change("low_rate", "high_rate"),
            "risk_multiple": or_zero(safe_rate("high_rate", "low_rate")),
        }
    )


def concentration_matrix(segments: DataFrame) -> DataFrame:
    """Assign each row of :func:`segment_performance` to a size and risk quadrant.

    A segment is large if it holds more than an equal share of its type's exposure, and risky if its
    default rate exceeds the portfolio's. ``excess_defaults`` is the number of defaults above that
    expected at the portfolio rate.
    """
    equal_share = 1 / total_over(F.lit(1), "segment_type")
    size_label = F.when(F.col("exposure_share") > equal_share, "large").otherwise(
        "small"
    )
    risk_label = F.when(F.col("vs_portfolio_pp") > 0, "risky").otherwise("sound")
    return segments.select(
        *SEGMENT_KEYS,
        "loans",
        "exposure_share",
        "default_rate",
        F.concat_ws("_", size_label, risk_label).alias("quadrant"),
        (F.col("loans") * F.col("vs_portfolio_pp") / 100).alias("excess_defaults"),
    )


def segment_confidence(segments: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute a Wilson score interval for each default rate in :func:`segment_performance`.

    A segment is ``riskier`` or ``safer`` if the portfolio rate lies outside its interval, and
    otherwise ``undecided``. There is no correction for multiple comparisons, so expect a few false
    positives when there are many segments.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    loans = F.col("loans")
    rate = F.col("default_rate")
    rate_diff = F.col("vs_portfolio_pp") / 100
    centre = (F.col("defaults") + z**2 / 2) / (loans + z**2)
    margin = z * F.sqrt(loans * rate * (1 - rate) + z**2 / 4) / (loans + z**2)
    portfolio_rate = rate - rate_diff
    is_not_significant = loans * rate_diff**2 <= z**2 * portfolio_rate * (
        1 - portfolio_rate
    )
    risk_label = (
        F.when(is_not_significant, "undecided")
        .when(rate_diff > 0, "riskier")
        .otherwise("safer")
    )
    bounds = alias_columns(
        lower_rate=clamp(centre - margin, 0, 1), upper_rate=clamp(centre + margin, 0, 1)
    )
    return segments.select(
        *SEGMENT_KEYS, loans, "defaults", rate, *bounds, risk_label.alias("verdict")
    )


def top_default_contributor(
    segments: DataFrame, segment_type: str = "purpose", top_n: int = 1
) -> DataFrame:
    """Return the rows of :func:`segment_performance` with the most defaults for a segment type."""
    return (
        segments.filter(F.col("segment_type") == segment_type)
        .orderBy(F.desc("defaults"), "segment_value")
        .limit(top_n)
        .select(
            *alias_columns({segment_type: "segment_value"}),
            "default_contribution",
            "exposure_share",
        )
    )


def tail_concentration(
    loans: DataFrame, grades: Sequence[str] = HIGH_RISK_GRADES
) -> DataFrame:
    """Compute the high-risk grades' shares of exposure and defaults among matured loans."""
    scopes = {
        "tail": default_measures(among=F.col("grade").isin(*grades)),
        "portfolio": default_measures(),
    }
    totals = [
        measures[name].alias(f"{scope}_{name}")
        for scope, measures in scopes.items()
        for name in ("loans", "exposure", "defaults")
    ]
    shares = {
        "exposure_share": safe_rate("tail_exposure", "portfolio_exposure"),
        "default_share": safe_rate("tail_defaults", "portfolio_defaults"),
    }
    return matured_loans(loans).agg(*totals).withColumns(shares)
