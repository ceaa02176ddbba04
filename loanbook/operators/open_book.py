"""Risk metrics for the open book: loans in an open status with outstanding principal."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, sum_if, weighted_average
from loanbook.functions.columns import clamp, alias_columns
from loanbook.functions.exact import exact_total
from loanbook.functions.rates import safe_rate
from loanbook.operators.joins import join_null_safe
from loanbook.operators.ordering import (
    contains_rank,
    rank_at_percentile,
    running_totals,
)
from loanbook.operators.populations import open_loans
from loanbook.operators.segment_risk import MIN_SEGMENT_LOANS, segment_extremes
from loanbook.operators.segments import (
    SEGMENT_KEYS,
    aggregate_by_segment,
    drop_null_segments,
)
from loanbook.policy import CURRENT, DEFAULT

OPEN_BOOK_SEGMENTS = ("grade", "status", "term", "purpose", "state")
WATCHLIST_LENGTH = 25
_BALANCE = "outstanding_principal"


@cache
def _portfolio_measures() -> dict[str, Column]:
    return {
        "delinquent_exposure_rate": safe_rate(
            sum_if("is_delinquent", _BALANCE), F.sum(_BALANCE)
        ),
        "weighted_average_interest_rate": weighted_average("interest_rate", _BALANCE),
        "exposure_weighted_months_on_book": weighted_average(
            "months_on_book", _BALANCE
        ),
    }


def open_book_summary(loans: DataFrame) -> DataFrame:
    """Summarize exposure by status, with weighted interest rate and seasoning, in a single row."""
    status_conditions = {
        "current": F.col("loan_status") == CURRENT,
        "delinquent": F.col("is_delinquent"),
        "default": F.col("loan_status") == DEFAULT,
    }
    measures = {"loans": F.count("*"), "outstanding_exposure": exact_total(_BALANCE)}
    for status, condition in status_conditions.items():
        measures[f"{status}_loans"] = F.count_if(condition)
        measures[f"{status}_exposure"] = sum_if(condition, _BALANCE)
    return open_loans(loans).agg(*alias_columns(measures, **_portfolio_measures()))


def open_book_segments(
    loans: DataFrame, segment_types: Sequence[str] = OPEN_BOOK_SEGMENTS
) -> DataFrame:
    """Compute exposure and delinquency per segment, with shares relative to the whole open book."""
    measures = {"loans": F.count("*"), "outstanding_exposure": F.sum(_BALANCE)}
    segments = aggregate_by_segment(
        open_loans(loans), segment_types, {**measures, **_portfolio_measures()}
    )
    return drop_null_segments(
        segments.select(
            *SEGMENT_KEYS,
            *measures,
            share_of("outstanding_exposure", "segment_type").alias("exposure_share"),
            "weighted_average_interest_rate",
            "delinquent_exposure_rate",
            "exposure_weighted_months_on_book",
        )
    )


def delinquency_spread(
    segments: DataFrame, min_loans: int = MIN_SEGMENT_LOANS
) -> DataFrame:
    """Return the least and most delinquent grades from :func:`open_book_segments`.

    Grades with fewer than ``min_loans`` loans are excluded, so the result may be empty.
    """
    grades = segments.filter(F.col("segment_type") == "grade")
    return (
        segment_extremes(grades, "delinquent_exposure_rate", min_loans)
        .drop("segment_type")
        .withColumnsRenamed({"low_segment": "low_grade", "high_segment": "high_grade"})
        .withColumn("spread_multiple", safe_rate("high_rate", "low_rate"))
    )


def exposure_concentration(loans: DataFrame) -> DataFrame:
    """Compute exact balance quantiles, top-decile share, Herfindahl index and Gini per state.

    Equal balances are grouped and ranked across range partitions to avoid processing a whole state
    in one task. The Gini sum avoids pairwise comparisons: each balance is added once per smaller
    loan and subtracted once per larger loan.
    """
    balance = F.col(_BALANCE)
    tie_count = F.col("ties")
    group_size = F.col("total_ties")
    balances = (
        open_loans(loans).groupBy("state", balance).agg(F.count("*").alias("ties"))
    )
    ranked = running_totals(balances, [balance], {"ties": tie_count}, within=["state"])
    num_smaller = F.col("running_ties") - tie_count
    num_larger = group_size - F.col("running_ties")
    top_decile_count = clamp(
        rank_at_percentile(group_size, 10) - num_larger, 0, tie_count
    )
    loan_count = F.sum(tie_count)
    exposure = F.sum(balance * tie_count)

    def percentile(percent: int) -> Column:
        return F.max(
            F.when(
                contains_rank(rank_at_percentile(group_size, percent), "ties"), balance
            )
        )

    return ranked.groupBy("state").agg(
        *alias_columns(
            loans=loan_count,
            outstanding_exposure=exposure,
            median_balance=percentile(50),
            p99_balance=percentile(99),
            top_decile_share=F.sum(balance * top_decile_count) / exposure,
            herfindahl_index=F.sum(balance * balance * tie_count) / exposure / exposure,
            gini=F.sum(balance * tie_count * (num_smaller - num_larger))
            / exposure
            / loan_count,
        )
    )


def delinquent_watchlist(loans: DataFrame, top_n: int = WATCHLIST_LENGTH) -> DataFrame:
    """Return the largest delinquent loans per state with cumulative share of delinquent balance.

    Filtering on the rank lets each task keep only its local top rows before the shuffle.
    """
    delinquent = open_loans(loans).filter("is_delinquent")
    state_totals = delinquent.groupBy("state").agg(
        F.sum(_BALANCE).alias("state_balance")
    )
    rank_window = Window.partitionBy("state").orderBy(F.desc(_BALANCE), "source_pos")
    watchlist = delinquent.select(
        "state",
        F.row_number().over(rank_window).alias("priority"),
        "source_pos",
        "grade",
        "loan_status",
        _BALANCE,
    ).filter(F.col("priority") <= top_n)
    running_balance = F.sum(_BALANCE).over(
        Window.partitionBy("state").orderBy("priority")
    )
    share = F.least(F.col("listed_balance") / F.col("state_balance"), F.lit(1.0))
    return (
        join_null_safe(
            watchlist.withColumn("listed_balance", running_balance),
            state_totals,
            ["state"],
        )
        .withColumn("cumulative_share", share)
        .drop("listed_balance", "state_balance")
    )
