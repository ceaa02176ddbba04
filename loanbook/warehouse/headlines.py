"""Headline metrics for the dashboard's front page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.operators.joins import join_summaries
from loanbook.operators.segment_risk import MIN_SEGMENT_LOANS
from loanbook.operators.segments import SEGMENT_KEYS
from loanbook.operators.vintages import vintage_trend
from loanbook.policy import BASELINE
from loanbook.warehouse.build import Build


def headlines(build: Build, min_loans: int = MIN_SEGMENT_LOANS) -> DataFrame:
    """Return one row of headline metrics from the marts, with nulls where data is insufficient."""
    losses = build.mart("expected_loss_summary")
    baseline = losses.filter(F.col("scenario_key") == BASELINE)
    worst_scenario = losses.orderBy(F.desc("pd_multiplier"), "scenario_key").limit(1)
    eligible_segments = build.mart("segment_performance").filter(
        F.col("loans") >= min_loans
    )
    riskiest_segment = eligible_segments.orderBy(
        F.desc("default_rate"), *SEGMENT_KEYS
    ).limit(1)
    worsening_vintage = vintage_trend(build.mart("vintage_performance")).filter(
        "is_largest_deterioration"
    )
    return join_summaries(
        build.mart("executive_summary").select(
            "matured_loans",
            "matured_exposure",
            "resolved_default_rate",
            "matured_default_rate",
        ),
        build.mart("open_book_summary").select(
            "outstanding_exposure", "delinquent_exposure"
        ),
        baseline.select(*alias_columns(baseline_loss="expected_loss")),
        worst_scenario.select(
            *alias_columns(
                harshest_scenario="scenario_key", harshest_loss="expected_loss"
            )
        ),
        riskiest_segment.select(
            *alias_columns(
                {f"riskiest_{name}": name for name in (*SEGMENT_KEYS, "default_rate")}
            )
        ),
        worsening_vintage.select(
            *alias_columns(worsening_vintage="issue_year", worsening_pp="change_pp")
        ),
    ).withColumn("reconciled", F.lit(all(build.verdicts.values())))
