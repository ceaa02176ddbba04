"""Parse raw string records into typed, classified loans, without filtering or deduplicating."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.bands import BANDS
from loanbook.functions.columns import (
    with_pushdown_barrier,
    with_split_codegen,
    alias_columns,
    or_zero,
)
from loanbook.functions.dates import calendar_months
from loanbook.operators.numbering import add_row_numbers
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.schema import LOAN_COLUMNS, require_columns, typed_fields, typed_record

# Fact table columns, in output order.
FACT_COLUMNS = """
    loan_id source_row_number loan_amount funded_amount outstanding_principal term_months
    interest_rate grade sub_grade annual_income issue_date issue_year contractual_maturity_date
    is_contractually_mature months_on_book remaining_contract_months loan_status purpose dti state
    earliest_credit_line total_payment principal_received interest_received late_fees_received
    recoveries collection_recovery_fee net_recovery principal_recovery_applied
    gross_principal_shortfall net_credit_loss net_cash_return last_payment_date
    last_credit_pull_date is_default_strict is_non_default_strict is_delinquent is_charged_off
    is_open_book is_model_eligible interest_rate_band dti_band income_band loan_amount_band
""".split()

WATERFALL_COLUMNS = (
    "net_recovery",
    "gross_principal_shortfall",
    "principal_recovery_applied",
    "net_credit_loss",
    "net_cash_return",
)

CASH_TOLERANCE = 0.02
_CASH_COMPONENTS = (
    "principal_received",
    "interest_received",
    "late_fees_received",
    "recoveries",
)
# Maximum floating-point error from parsing and summing five doubles, relative to the largest. Keeps
# a difference of exactly two cents within tolerance, regardless of the magnitude of the amounts.
_FLOAT_TOLERANCE = 2.0**-49


def classify_loans(
    records: DataFrame, policy: Policy = STANDARD_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the loan columns and derive status, maturity, loss and band columns from them.

    This is a pure projection, so it supports streaming, and Spark parses only the fields a query
    uses, once each. ``keep`` lists additional passthrough columns; filter on those beforehand to
    enable file pruning. A blank id becomes a null ``loan_id``.
    """
    require_columns(records.columns, (*LOAN_COLUMNS, *keep))
    base_columns, dependent_columns = _derived_columns(policy)
    # Every population filters on status first, so other fields are parsed only for matching loans.
    status = with_pushdown_barrier(typed_fields()["loan_status"])
    typed_loans = records.select(
        *keep, *alias_columns(typed_fields(), loan_status=status)
    )
    return typed_loans.withColumns(base_columns).withColumns(dependent_columns)


def fact_loan(records: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Build the fact table: one row per record, numbered in source order, with a non-null id.

    An existing ``source_row_number`` is preserved; otherwise rows are numbered by
    ``source_pos``. Blank ids are replaced with ``row-<number>``.
    """
    require_columns(records.columns)
    if "source_row_number" not in records.columns:
        require_columns(records.columns, ["source_pos"])
        records = add_row_numbers(records, "source_pos", "source_row_number")
    loans = records.select("source_row_number", *alias_columns(typed_record()))
    for columns in _derived_columns(policy):
        loans = loans.withColumns(with_split_codegen(columns))
    fallback_id = F.concat(F.lit("row-"), F.col("source_row_number").cast("string"))
    return loans.withColumn("loan_id", F.coalesce("loan_id", fallback_id)).select(
        FACT_COLUMNS
    )


def is_cash_break() -> Column:
    """Flag total cash that differs from its component sum by over two cents; null on null input."""
    total = F.col("total_payment")
    components = [F.col(name) for name in _CASH_COMPONENTS]
    max_abs = F.greatest(*map(F.abs, [total, *components]))
    return (
        F.abs(total - sum(components[1:], components[0]))
        > CASH_TOLERANCE + _FLOAT_TOLERANCE * max_abs
    )


def unpaid_principal() -> Column:
    """Return the principal shortfall a loan would have if it were charged off."""
    return _excess("funded_amount", "principal_received")


@lru_cache(maxsize=16)
def _derived_columns(policy: Policy) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build two projections, the second dependent on the first; cached to avoid many JVM calls."""
    bands = {name: banding.label() for name, banding in BANDS.items()}
    normalized_id = {"loan_id": F.when(F.col("loan_id") != "", F.col("loan_id"))}
    return (
        {
            **normalized_id,
            **_status_flags(policy),
            **_calendar_columns(policy),
            **bands,
        },
        {**_maturity_columns(policy), **_loss_waterfall()},
    )


def _status_flags(policy: Policy) -> dict[str, Column]:
    status = F.col("loan_status")
    has_balance = or_zero("outstanding_principal") > 0
    return {
        "is_default_strict": status.isin(*policy.default_statuses),
        "is_non_default_strict": status.isin(*policy.non_default_statuses),
        "is_delinquent": status.isin(*policy.delinquent_statuses),
        "is_charged_off": status.isin(*policy.charged_off_statuses),
        "is_model_eligible": status.isin(*policy.eligible_statuses),
        "is_open_book": status.isin(*policy.open_statuses) & has_balance,
    }


def _calendar_columns(policy: Policy) -> dict[str, Column]:
    observation_date = F.lit(policy.source_observation_date)
    return {
        "issue_year": F.year("issue_date"),
        "contractual_maturity_date": F.add_months("issue_date", "term_months"),
        "months_on_book": calendar_months("issue_date", observation_date).cast("long"),
    }


def _maturity_columns(policy: Policy) -> dict[str, Column]:
    remaining_months = F.col("term_months") - F.col("months_on_book")
    return {
        "is_contractually_mature": F.col("contractual_maturity_date")
        <= policy.snapshot_date,
        "remaining_contract_months": F.greatest(remaining_months, F.lit(0)),
    }


def _loss_waterfall() -> dict[str, Column]:
    """Build the loss columns: net recoveries reduce the charge-off shortfall, floored at zero."""
    net_recovery = _excess("recoveries", "collection_recovery_fee")
    shortfall = F.when(F.col("is_charged_off"), unpaid_principal()).otherwise(0.0)
    applied_recovery = F.least(net_recovery, shortfall)
    net_cash = or_zero("total_payment") - or_zero("collection_recovery_fee")
    return {
        "net_recovery": net_recovery,
        "gross_principal_shortfall": shortfall,
        "principal_recovery_applied": applied_recovery,
        "net_credit_loss": shortfall - applied_recovery,
        "net_cash_return": net_cash - or_zero("funded_amount"),
    }


def _excess(amount: str, deduction: str) -> Column:
    return F.greatest(or_zero(amount) - or_zero(deduction), F.lit(0.0))
