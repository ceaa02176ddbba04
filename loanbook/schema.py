"""Loan source schema: the 23 required columns and their parsers."""

from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column

from loanbook.errors import InvalidSource
from loanbook.functions.columns import with_split_codegen
from loanbook.functions.parsing import (
    parse_code,
    parse_label,
    parse_month,
    parse_number,
    parse_percent,
    parse_term,
    parse_text,
)


class LoanField(NamedTuple):
    """A source column, its name in the fact table and its parser."""

    source: str
    name: str
    parse: Callable[[str], Column]


LOAN_FIELDS = (
    LoanField("id", "loan_id", parse_text),
    LoanField("loan_amnt", "loan_amount", parse_number),
    LoanField("funded_amnt", "funded_amount", parse_number),
    LoanField("out_prncp", "outstanding_principal", parse_number),
    LoanField("term", "term_months", parse_term),
    LoanField("int_rate", "interest_rate", parse_percent),
    LoanField("grade", "grade", parse_code),
    LoanField("sub_grade", "sub_grade", parse_code),
    LoanField("annual_inc", "annual_income", parse_number),
    LoanField("issue_d", "issue_date", parse_month),
    LoanField("loan_status", "loan_status", parse_text),
    LoanField("purpose", "purpose", parse_label),
    LoanField("dti", "dti", parse_number),
    LoanField("addr_state", "state", parse_code),
    LoanField("earliest_cr_line", "earliest_credit_line", parse_text),
    LoanField("total_pymnt", "total_payment", parse_number),
    LoanField("total_rec_prncp", "principal_received", parse_number),
    LoanField("total_rec_int", "interest_received", parse_number),
    LoanField("total_rec_late_fee", "late_fees_received", parse_number),
    LoanField("recoveries", "recoveries", parse_number),
    LoanField("collection_recovery_fee", "collection_recovery_fee", parse_number),
    LoanField("last_pymnt_d", "last_payment_date", parse_month),
    LoanField("last_credit_pull_d", "last_credit_pull_date", parse_month),
)

LOAN_COLUMNS = tuple(field.source for field in LOAN_FIELDS)


@cache
def typed_fields() -> dict[str, Column]:
    """Return the parsing expression for each loan column, keyed by fact table column name."""
    return {field.name: field.parse(field.source) for field in LOAN_FIELDS}


@cache
def typed_record() -> dict[str, Column]:
    """Return :func:`typed_fields` with split code generation.

    Intended for steps that use all of the fields and do not filter on any of them.
    """
    return with_split_codegen(typed_fields())


def require_columns(
    columns: Iterable[str], required: Iterable[str] = LOAN_COLUMNS
) -> None:
    """Raise ``InvalidSource`` if a required column is missing, ignoring order and extra columns."""
    if missing := sorted(set(required) - set(columns)):
        raise InvalidSource(f"the source lacks required columns: {', '.join(missing)}")
