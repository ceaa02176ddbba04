"""Probability of default (PD) and loss given default (LGD) per grade, from matured loans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import sum_if, total_over
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.rates import safe_rate, smoothed_rate
from loanbook.operators.populations import benchmark_loans, is_graded, is_matured
from loanbook.policy import STANDARD_POLICY, Policy

_SHORTFALL = "gross_principal_shortfall"
_LOSS = "net_credit_loss"


def history_totals(condition: Column) -> list[Column]:
    """Return the aggregate expressions a benchmark needs, over loans matching ``condition``."""
    return alias_columns(
        {
            "reference_loans": F.count_if(condition),
            "defaults": F.count_if(condition & F.col("is_default_strict")),
            _SHORTFALL: or_zero(sum_if(condition, _SHORTFALL)),
            _LOSS: or_zero(sum_if(condition, _LOSS)),
        }
    )


def pooled_priors(total_fn: Callable[[str], Column], fallback_lgd: Column) -> Column:
    """Return a struct of portfolio PD and LGD; ``total_fn`` maps a column name to its total."""
    lgd = F.coalesce(safe_rate(total_fn(_LOSS), total_fn(_SHORTFALL)), fallback_lgd)
    pd = safe_rate(total_fn("defaults"), total_fn("reference_loans"))
    return F.struct(*alias_columns(overall_pd=pd, overall_lgd=lgd))


def smooth_grades(
    grades: DataFrame, priors: Column, pd_weight: Column, lgd_weight: Column
) -> DataFrame:
    """Add smoothed PD and LGD, and the :func:`pooled_priors` used, to each grade's totals."""
    benchmarks = alias_columns(
        benchmark_pd=smoothed_rate(
            "defaults", "reference_loans", "priors.overall_pd", pd_weight
        ),
        benchmark_lgd=smoothed_rate(
            _LOSS, _SHORTFALL, "priors.overall_lgd", lgd_weight
        ),
    )
    return grades.withColumn("priors", priors).select(
        *grades.columns, *benchmarks, "priors.*"
    )


def portfolio_priors(loans: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Return one row with the PD and LGD smoothing priors and their underlying totals."""
    totals = benchmark_loans(loans).agg(*history_totals(F.lit(True)))
    priors = pooled_priors(F.col, F.lit(policy.fallback_lgd))
    return totals.withColumn("priors", priors).select(*totals.columns, "priors.*")


def grade_risk_benchmark(
    loans: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return smoothed PD and LGD per grade; grades with no history get the portfolio priors."""
    grades = (
        loans.filter(is_graded())
        .withColumn("is_history", is_matured())
        .groupBy("grade")
        .agg(*history_totals(F.col("is_history")))
    )
    return _smooth_by_policy(grades, policy)


def benchmark_from_pools(
    pools: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute :func:`grade_risk_benchmark` from graded loan pools with matured-loan totals."""
    totals = {
        name: F.sum(name) for name in ("reference_loans", "defaults", _SHORTFALL, _LOSS)
    }
    return _smooth_by_policy(pools.groupBy("grade").agg(*alias_columns(totals)), policy)


def _smooth_by_policy(grades: DataFrame, policy: Policy) -> DataFrame:
    return smooth_grades(
        grades,
        priors=pooled_priors(total_over, F.lit(policy.fallback_lgd)),
        pd_weight=F.lit(policy.pd_smoothing_observations),
        lgd_weight=F.lit(policy.lgd_smoothing_exposure),
    )


def benchmark_rates(benchmark: DataFrame) -> DataFrame:
    """Select the benchmark columns needed for scoring."""
    return benchmark.select("grade", "benchmark_pd", "benchmark_lgd")
