"""Write the audit sample table."""

from pyspark.sql import DataFrame

from loanbook.operators.sampling import audit_sample
from loanbook.storage.store import Store

# Columns an auditor needs to locate a loan's file and verify its recorded outcome.
AUDITED_COLUMNS = (
    "source_pos",
    "loan_id",
    "grade",
    "issue_date",
    "term_months",
    "funded_amount",
    "loan_status",
    "is_default_strict",
)


def write_audit_sample(loans: DataFrame, folder: str, seed: int = 0) -> DataFrame:
    """Write and return the audit sample with its weights, replacing any previous sample."""
    sample = audit_sample(loans, seed=seed).select(
        *AUDITED_COLUMNS, "grade_loans", "sample_weight"
    )
    with Store(loans.sparkSession, folder).new_version() as version:
        return version.write("audit_sample", sample)
