"""Shared definitions of the reporting populations and their loan default measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.aggregates import sum_if
from loanbook.functions.columns import alias_columns
from loanbook.functions.rates import safe_rate

RESOLVED = "resolved"
FULLY_MATURED = "fully_matured"


def is_resolved() -> Column:
    """Check whether a loan has a known outcome, issue month and funded amount."""
    has_issue_date = F.col("issue_date").isNotNull()
    return (
        F.col("is_model_eligible") & has_issue_date & F.col("funded_amount").isNotNull()
    )


def is_matured() -> Column:
    """Check whether a loan is resolved and reached contractual maturity by the cutoff."""
    is_contractually_mature = F.col("is_contractually_mature")
    return (
        F.col("is_model_eligible")
        & is_contractually_mature
        & F.col("funded_amount").isNotNull()
    )


def is_open() -> Column:
    """Check whether a loan has an open status and a positive balance."""
    return F.col("is_open_book")


def is_graded() -> Column:
    """Check whether the grade is non-null. An empty string counts as a grade."""
    return F.col("grade").isNotNull()


def resolved_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(is_resolved())


def matured_loans(loans: DataFrame) -> DataFrame:
    return loans.filter(is_matured())


def benchmark_loans(loans: DataFrame) -> DataFrame:
    """Return the matured, graded loans used to estimate grade benchmarks."""
    return loans.filter(is_matured() & is_graded())


def open_loans(loans: DataFrame, graded: bool = False) -> DataFrame:
    """Return open loans. If ``graded`` is set, keep only graded loans, which can be scored."""
    return loans.filter(is_open() & is_graded() if graded else is_open())


def explode_populations(loans: DataFrame, **members: Column) -> DataFrame:
    """Return one row per loan and matching population, tagged with ``population_scope``."""
    flagged = loans.withColumns(members)
    unpivoted = flagged.unpivot(
        loans.columns, list(members), "population_scope", "_is_member"
    )
    return unpivoted.filter("_is_member").drop("_is_member")


def loan_populations(loans: DataFrame, key_col: str = "source_pos") -> DataFrame:
    """List the loans in each population so published rates can be traced to their source rows."""
    historical_scopes = {
        RESOLVED: is_resolved(),
        FULLY_MATURED: is_matured(),
        "benchmark": is_matured() & is_graded(),
    }
    open_scopes = {"open": is_open(), "open_graded": is_open() & is_graded()}
    is_open_scope = F.col("population_scope").isin(*open_scopes)
    exposure = F.when(is_open_scope, F.col("outstanding_principal")).otherwise(
        F.col("funded_amount")
    )
    return explode_populations(loans, **historical_scopes, **open_scopes).select(
        "population_scope",
        key_col,
        *alias_columns(exposure=exposure, is_default="is_default_strict")
    )


def default_measures(among: Column | None = None) -> dict[str, Column]:
    """Return aggregates for loan count, funded exposure, defaults and both default rates.

    ``among`` is an optional row filter. If no rows match, every measure except ``loans`` is null.
    If there are no defaults, ``exposure_default_rate`` is null.
    """
    among = F.lit(True) if among is None else among
    is_default = F.col("is_default_strict")
    loan_count = F.count_if(among)
    exposure = sum_if(among, "funded_amount")
    default_count = sum_if(among, is_default.cast("long"))
    return {
        "loans": loan_count,
        "exposure": exposure,
        "defaults": default_count,
        "default_rate": safe_rate(default_count, loan_count),
        "exposure_default_rate": safe_rate(
            sum_if(among & is_default, "funded_amount"), exposure
        ),
    }


def outcome_counts() -> list[Column]:
    """Return count aggregates for ``loans`` and ``defaults``."""
    return alias_columns(loans=F.count("*"), defaults=F.count_if("is_default_strict"))
