"""Row-level validation of the servicing feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import broken_rules, or_zero
from loanbook.functions.dates import utc_day
from loanbook.operators.fact import classify_loans, is_cash_break
from loanbook.policy import STANDARD_POLICY, Policy


def arrival_delay_days() -> Column:
    """Return the days from ``as_of_date`` to the UTC arrival date; negative if post-dated."""
    return F.datediff(utc_day("received_at"), "as_of_date")


def validate_updates(updates: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Deduplicate raw updates and add ``deliveries``, ``loan_id`` and rejection ``reasons``."""
    is_known_status = F.col("loan_status").isin(
        *policy.eligible_statuses, *policy.open_statuses
    )
    rejection_reasons = broken_rules(
        {
            "bad_funded_amount": or_zero("funded_amount") <= 0,
            "bad_issue_date": F.col("issue_date").isNull(),
            "bad_term": F.col("term_months").isNull(),
            "blank_id": F.col("loan_id").isNull(),
            "cash_break": is_cash_break(),
            "negative_balance": F.col("outstanding_principal") < 0,
            "post_dated": arrival_delay_days() < 0,
            "unknown_status": ~is_known_status.eqNullSafe(True),
        }
    )
    deduplicated = updates.groupBy(*updates.columns).agg(
        F.count("*").alias("deliveries")
    )
    deduplicated = deduplicated.withColumn("as_sent", F.struct("*"))
    classified = classify_loans(
        deduplicated, policy, keep=["as_sent", "as_of_date", "received_at"]
    )
    return classified.select("as_sent.*", "loan_id", rejection_reasons.alias("reasons"))
