"""Lifetime expected loss of the open book under stress scenarios.

PD and LGD depend only on grade, default status and scenario. All totals are therefore computed
from *pools* of similar loans, pre-aggregated before benchmarks and scenarios are applied.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import share_of, sum_if, total_over
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.exact import exact_total, from_exact, sum_exact, to_exact
from loanbook.functions.rates import (
    expected_loss,
    percentage_point_change,
    relative_change,
    safe_rate,
    stressed_pd,
)
from loanbook.operators.benchmark import benchmark_rates
from loanbook.operators.joins import broadcast_if_small
from loanbook.operators.populations import open_loans
from loanbook.operators.scenarios import SCENARIO_COLUMNS, explode_scenarios
from loanbook.operators.segments import SEGMENT_KEYS, unpivot_segments
from loanbook.policy import BASELINE, HIGH_RISK_GRADES, Scenario

DETAIL_GRAIN = ("issue_year", "loan_status")
LOSS_CAPACITY_PERCENTS = (15, 20, 30, 50, 75, 95)
_EXPOSURE = "exposure_at_default"


def apply_scenarios(exposures: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Apply stress scenarios to loans or pools joined to benchmarks. LGD is never stressed."""
    scenario_rates = {
        "scenario_pd": stressed_pd(
            "benchmark_pd", "pd_multiplier", "is_default_strict"
        ),
        "scenario_lgd": F.col("benchmark_lgd"),
    }
    return (
        explode_scenarios(exposures, scenarios)
        .withColumns(scenario_rates)
        .withColumn(
            "expected_loss", expected_loss(_EXPOSURE, "scenario_pd", "scenario_lgd")
        )
    )


def benchmark_lookup(benchmark: DataFrame) -> DataFrame:
    """Materialize benchmark rates as a reusable lookup table for loan-level joins."""
    return broadcast_if_small(benchmark_rates(benchmark))


def score_open_loans(
    loans: DataFrame, lookup: DataFrame, scenarios: Sequence[Scenario]
) -> DataFrame:
    """Return PD, LGD and expected loss per open loan and scenario from :func:`benchmark_lookup`."""
    exposures = open_loans(loans).withColumn(_EXPOSURE, F.col("outstanding_principal"))
    return apply_scenarios(exposures.join(lookup, "grade"), scenarios)


def aggregate_open_pools(
    loans: DataFrame, benchmark: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate open loan count and exposure by grade, default flag and ``by``; join benchmarks."""
    exposure = sum_exact(to_exact("outstanding_principal"))
    return (
        open_loans(loans, graded=True)
        .groupBy("grade", "is_default_strict", *by)
        .agg(*alias_columns(loans=F.count("*"), exact_exposure=exposure))
        .withColumn(_EXPOSURE, from_exact("exact_exposure"))
        .join(benchmark_rates(benchmark), "grade")
    )


def score_pools(
    loans: DataFrame,
    benchmark: DataFrame,
    scenarios: Sequence[Scenario],
    by: Sequence[str] = DETAIL_GRAIN,
) -> DataFrame:
    """Return PD, LGD and expected loss per pool and scenario, as input to the roll-ups below."""
    return apply_scenarios(aggregate_open_pools(loans, benchmark, by), scenarios)


def loss_totals() -> dict[str, Column]:
    """Return aggregates for scored pools, summed exactly so equal scenarios give equal totals."""
    return {
        "loans": F.sum("loans"),
        _EXPOSURE: from_exact(sum_exact("exact_exposure")),
        "expected_loss": exact_total("expected_loss"),
    }


@cache
def _loss_measures() -> list[Column]:
    totals = loss_totals()

    def weight_by_exposure(rate_column: str) -> Column:
        return safe_rate(
            exact_total(F.col(rate_column) * F.col(_EXPOSURE)), exact_total(_EXPOSURE)
        )

    return alias_columns(
        totals,
        expected_loss_rate=safe_rate(totals["expected_loss"], totals[_EXPOSURE]),
        exposure_weighted_pd=weight_by_exposure("scenario_pd"),
        exposure_weighted_lgd=weight_by_exposure("scenario_lgd"),
    )


def expected_loss_scenarios(pools: DataFrame) -> DataFrame:
    """Aggregate expected loss by scenario, vintage, grade and status."""
    return pools.groupBy(*SCENARIO_COLUMNS, "issue_year", "grade", "loan_status").agg(
        *_loss_measures()
    )


def expected_loss_summary(pools: DataFrame) -> DataFrame:
    """Return expected loss per scenario and its change from baseline; empty without a baseline."""
    is_baseline = F.col("scenario_key") == BASELINE
    loss = F.col("expected_loss")
    rate = F.col("expected_loss_rate")
    baseline = F.max(
        F.when(is_baseline, F.struct(*alias_columns(loss=loss, rate=rate)))
    )
    changes = {
        "expected_loss_change": loss - F.col("baseline.loss"),
        "expected_loss_relative_change": relative_change("baseline.loss", loss),
        "expected_loss_rate_change_pp": percentage_point_change("baseline.rate", rate),
    }
    return (
        pools.groupBy(*SCENARIO_COLUMNS)
        .agg(*_loss_measures())
        .withColumn("baseline", baseline.over(Window.partitionBy()))
        .filter(F.col("baseline").isNotNull())
        .withColumns(changes)
        .drop("baseline")
    )


def expected_loss_contribution(pools: DataFrame) -> DataFrame:
    """Return the share of each scenario's exposure and loss per grade, status and vintage."""
    partition_keys = ("scenario_key", "segment_type")
    shares = {
        "exposure_share": share_of(_EXPOSURE, *partition_keys),
        "loss_share": share_of("expected_loss", *partition_keys),
    }
    return (
        unpivot_segments(pools, ("grade", "status", "vintage"))
        .fillna({"segment_value": "unknown"})
        .groupBy("scenario_key", *SEGMENT_KEYS)
        .agg(*alias_columns(loss_totals()))
        .withColumns(shares)
    )


def high_risk_open_exposure(
    pools: DataFrame, grades: Sequence[str] = HIGH_RISK_GRADES
) -> DataFrame:
    """Return the share of exposure and loss in high-risk grades, by scenario and state."""
    is_high_risk = F.col("grade").isin(*grades)
    totals = alias_columns(
        loss_totals(),
        tail_loans=or_zero(sum_if(is_high_risk, "loans")),
        tail_exposure=or_zero(sum_if(is_high_risk, _EXPOSURE)),
        tail_expected_loss=or_zero(sum_if(is_high_risk, "expected_loss")),
    )
    shares = {
        "tail_exposure_share": safe_rate("tail_exposure", _EXPOSURE),
        "tail_loss_share": safe_rate("tail_expected_loss", "expected_loss"),
        "share_of_all_tail_exposure": share_of("tail_exposure", "scenario_key"),
    }
    return pools.groupBy("scenario_key", "state").agg(*totals).withColumns(shares)


def reverse_stress_multiplier(
    loans: DataFrame,
    benchmark: DataFrame,
    target_percents: Sequence[int] = LOSS_CAPACITY_PERCENTS,
) -> DataFrame:
    """Return the smallest PD multiplier at which each state's loss rate reaches each target.

    Loss is concave and piecewise linear in the multiplier: its slope drops each time a grade's PD
    is capped at 1, so it is the minimum of one line per grade. The result is the largest
    multiplier at which any of those lines reaches the target, so no iterative search is needed.
    """
    exposure = F.col(_EXPOSURE)
    pd = F.col("benchmark_pd")
    treat_as_default = F.col("is_default_strict") | pd.isNull()
    max_loss = exposure * F.col("benchmark_lgd")
    baseline_loss = max_loss * stressed_pd(pd, F.lit(1.0), "is_default_strict")
    max_variable_loss = F.when(~treat_as_default & (pd > 0), max_loss).otherwise(0.0)

    pd_desc_window = Window.partitionBy("state").orderBy(
        pd.desc(), "grade", "is_default_strict"
    )
    capped_window = pd_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    uncapped_window = pd_desc_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    state_exposure = total_over(exposure, "state")
    fixed_loss = total_over(F.when(treat_as_default, max_loss).otherwise(0.0), "state")
    loss_lines = aggregate_open_pools(loans, benchmark, by=["state"]).select(
        "state",
        *alias_columns(
            baseline_loss_rate=total_over(baseline_loss, "state") / state_exposure,
            ceiling=(fixed_loss + total_over(max_variable_loss, "state"))
            / state_exposure,
            intercept=(
                fixed_loss + or_zero(F.sum(max_variable_loss).over(capped_window))
            )
            / state_exposure,
            slope=F.sum(max_variable_loss * pd).over(uncapped_window) / state_exposure,
        ),
    )

    target_rate = F.col("target_percent") / 100
    multiplier = F.greatest(
        safe_rate(target_rate - F.col("intercept"), "slope"), F.lit(0.0)
    )
    return (
        loss_lines.withColumn("target_percent", F.explode(F.lit(list(target_percents))))
        .groupBy("state", "target_percent")
        .agg(
            F.max("baseline_loss_rate").alias("baseline_loss_rate"),
            F.max(F.when(target_rate <= F.col("ceiling"), multiplier)).alias(
                "required_multiplier"
            ),
        )
    )
