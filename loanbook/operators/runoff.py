"""Contractual runoff of current balances, assuming every open loan pays on schedule.

Expected loss uses the current balance as the exposure at default. This amortization schedule shows
how much of that balance would remain outstanding in each future month.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import clamp, alias_columns
from loanbook.functions.rates import safe_rate
from loanbook.operators.populations import open_loans
from loanbook.policy import STANDARD_POLICY, Policy


def open_book_runoff(loans: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Project balance, principal and interest by grade and month, with no default or prepayment.

    Each loan amortizes in level instalments over its remaining term. Loans past maturity or with
    no known schedule are due in the first month. Interest rates that are null or outside 0 to 100
    percent are treated as 0. Loans with the same rate and remaining term are aggregated before
    being exploded into monthly rows.
    """
    rate = F.col("interest_rate")
    month = F.col("month")
    balance = F.col("balance")
    repayment_terms = alias_columns(
        monthly_rate=F.when(rate.between(0, 100), rate / 100 / 12).otherwise(0.0),
        instalments=clamp("remaining_contract_months", 1, F.col("term_months")).cast(
            "int"
        ),
    )
    schedule = (
        open_loans(loans)
        .groupBy("grade", *repayment_terms)
        .agg(*alias_columns(loans=F.count("*"), balance=F.sum("outstanding_principal")))
        .withColumn("month", F.explode(F.sequence(F.lit(1), "instalments")))
        .withColumn("opening", balance * _remaining_balance_fraction(month - 1))
        .withColumn("closing", balance * _remaining_balance_fraction(month))
    )
    measures = {
        "loans": F.sum("loans"),
        "opening_balance": F.sum("opening"),
        "principal_due": F.sum(F.col("opening") - F.col("closing")),
        "interest_due": F.sum(F.col("opening") * F.col("monthly_rate")),
    }
    month_start = F.add_months(
        F.lit(policy.source_observation_date.replace(day=1)), month
    )
    return (
        schedule.groupBy("grade", month)
        .agg(*alias_columns(measures))
        .select("grade", month_start.alias("month_start"), *measures)
    )


def _remaining_balance_fraction(payments_made: Column) -> Column:
    """Return the fraction of a balance outstanding after ``payments_made`` level instalments."""
    growth_factor = 1 + F.col("monthly_rate")
    instalments = F.col("instalments")
    annuity_fraction = safe_rate(
        1 - growth_factor ** (payments_made - instalments),
        1 - growth_factor**-instalments,
    )
    return F.coalesce(annuity_fraction, 1 - payments_made / instalments)
