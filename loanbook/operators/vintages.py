"""Default experience by issue year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.rates import percentage_point_change, safe_rate
from loanbook.operators.maturity import MIN_VINTAGE_LOANS
from loanbook.operators.populations import (
    FULLY_MATURED,
    RESOLVED,
    default_measures,
    matured_loans,
    outcome_counts,
    resolved_loans,
    explode_populations,
)
from loanbook.operators.segments import with_subtotals

# Round percentage-point changes before ranking so floating-point error does not break ties.
_TIE_DECIMALS = 10


def vintage_performance(loans: DataFrame) -> DataFrame:
    """Compute default measures per issue year for resolved and matured loans. Supports streaming."""
    scopes = {RESOLVED: F.lit(True), FULLY_MATURED: F.col("is_contractually_mature")}
    return (
        explode_populations(resolved_loans(loans), **scopes)
        .groupBy("population_scope", "issue_year")
        .agg(*alias_columns(default_measures()))
    )


def vintage_trend(vintages: DataFrame, min_loans: int = MIN_VINTAGE_LOANS) -> DataFrame:
    """Compare each vintage in :func:`vintage_performance` with the previous and earliest ones.

    Only fully matured rows with at least ``min_loans`` loans are included.
    """
    eligible = vintages.filter(
        (F.col("population_scope") == FULLY_MATURED) & (F.col("loans") >= min_loans)
    )
    year_window = Window.orderBy("issue_year")
    rate = F.col("default_rate")
    trend = eligible.select(
        "issue_year",
        "loans",
        rate,
        F.lag("issue_year").over(year_window).alias("previous_year"),
        percentage_point_change(F.lag(rate).over(year_window), rate).alias("change_pp"),
        percentage_point_change(F.first(rate).over(year_window), rate).alias(
            "vs_earliest_pp"
        ),
    )
    change_window = Window.orderBy(
        F.round("change_pp", _TIE_DECIMALS).desc(), "issue_year"
    )
    is_largest_increase = (F.row_number().over(change_window) == 1) & (
        or_zero("change_pp") > 0
    )
    return trend.withColumn("is_largest_deterioration", is_largest_increase)


def vintage_grade_matrix(loans: DataFrame) -> DataFrame:
    """Compute matured loans' default, loss and interest rates by year and grade, with subtotals."""
    group_keys = ("issue_year", "grade")
    amounts = alias_columns(
        exposure=F.sum("funded_amount"),
        loss=F.sum("net_credit_loss"),
        priced=F.sum(F.col("funded_amount") * F.col("interest_rate")),
    )
    cells = matured_loans(loans).groupBy(*group_keys).agg(*outcome_counts(), *amounts)
    exposure = F.sum("exposure")
    return with_subtotals(
        cells,
        levels={"cell": group_keys, "vintage": ["issue_year"], "grade": ["grade"]},
        measures={
            "loans": or_zero(F.sum("loans")),
            "defaults": or_zero(F.sum("defaults")),
            "exposure": exposure,
            "default_rate": safe_rate(F.sum("defaults"), F.sum("loans")),
            "net_credit_loss_rate": safe_rate(F.sum("loss"), exposure),
            "weighted_interest_rate": safe_rate(F.sum("priced"), exposure),
        },
    )
