"""Control totals and reconciliation checks that determine whether a build can be published."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.exact import exact_total
from loanbook.operators.fact import is_cash_break
from loanbook.operators.joins import join_summaries
from loanbook.operators.populations import is_graded, is_open
from loanbook.policy import BASELINE

# Maximum absolute difference between the actual and expected value of each check.
TOLERANCES = {
    "unique_loan_grain": 0.0,
    "cash_flow_identity": 0.0,
    "open_book_summary_ead": 0.05,
    "expected_loss_population_ead": 0.05,
    "scenario_ead_consistency": 0.05,
    "lgd_recovery_identity": 1e-9,
}


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``duplicates``: the row count minus the exact distinct key count."""
    return df.agg((F.count("*") - F.count_distinct(key)).alias("duplicates"))


def control_totals(fact: DataFrame) -> DataFrame:
    """Return one row of control totals from the fact table, independent of any mart."""
    balance = F.col("outstanding_principal")
    return join_summaries(
        duplicate_count(fact, "loan_id"),
        fact.agg(
            F.count_if(is_cash_break()).alias("cash_breaks"),
            exact_total(F.when(is_open(), balance)).alias("open_balance"),
            exact_total(F.when(is_open() & is_graded(), balance)).alias(
                "graded_balance"
            ),
        ),
    )


def reconciliation_checks(
    fact: DataFrame, economics: DataFrame, open_book: DataFrame, losses: DataFrame
) -> DataFrame:
    """Reconcile the economics, open-book and expected-loss summaries against the fact table.

    Expected balances are recomputed from the fact table, so an altered mart fails. ``passed`` is
    null when there is nothing to compare, such as in a portfolio without charge-offs.
    """
    return check_marts(control_totals(fact), economics, open_book, losses)


def check_marts(
    totals: DataFrame, economics: DataFrame, open_book: DataFrame, losses: DataFrame
) -> DataFrame:
    """Run :func:`reconciliation_checks` against precomputed :func:`control_totals`."""
    exposure = F.col("exposure_at_default")
    loss_and_recovery = F.col("observed_lgd_proxy") + F.col("observed_recovery_rate")
    metrics = join_summaries(
        totals,
        open_book.select("outstanding_exposure"),
        losses.agg(
            F.max(F.when(F.col("scenario_key") == BASELINE, exposure)).alias(
                "scored_balance"
            ),
            (F.max(exposure) - F.min(exposure)).alias("scenario_gap"),
        ),
        economics.select(loss_and_recovery.alias("loss_and_recovery")),
    )
    checks = F.array(
        _build_check("unique_loan_grain", "duplicates", F.lit(0)),
        _build_check("cash_flow_identity", "cash_breaks", F.lit(0)),
        _build_check(
            "open_book_summary_ead", "outstanding_exposure", F.col("open_balance")
        ),
        _build_check(
            "expected_loss_population_ead", "scored_balance", F.col("graded_balance")
        ),
        _build_check("scenario_ead_consistency", "scenario_gap", F.lit(0)),
        _build_check("lgd_recovery_identity", "loss_and_recovery", F.lit(1)),
    )
    difference = F.abs(F.col("actual_value") - F.col("expected_value"))
    return metrics.select(F.inline(checks)).withColumn(
        "passed", difference <= F.col("tolerance")
    )


def _build_check(name: str, actual: str, expected: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.col(actual).cast("double").alias("actual_value"),
        expected.cast("double").alias("expected_value"),
        F.lit(TOLERANCES[name]).alias("tolerance"),
    )
