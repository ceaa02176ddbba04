"""Data-quality profiles of an extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.aggregates import sum_if
from loanbook.functions.columns import alias_columns, or_zero
from loanbook.functions.parsing import is_blank
from loanbook.operators.fact import is_cash_break
from loanbook.operators.joins import union_by_name
from loanbook.operators.populations import is_open
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.schema import LOAN_COLUMNS, LOAN_FIELDS, require_columns, typed_record


def data_quality_summary(loans: DataFrame) -> DataFrame:
    """Count valid rows, reconciled rows and the rows in each population."""
    is_eligible = F.col("is_model_eligible")
    conditions = {
        "raw_rows": F.lit(True),
        "valid_issue_date_rows": F.col("issue_date").isNotNull(),
        "valid_funded_amount_rows": F.col("funded_amount").isNotNull(),
        "cash_flow_reconciled_rows": ~is_cash_break(),
        "resolved_eligible_rows": is_eligible,
        "fully_matured_eligible_rows": is_eligible & F.col("is_contractually_mature"),
        "open_book_rows": is_open(),
        "delinquent_rows": F.col("is_delinquent"),
    }
    counts = {
        name: F.count_if(condition).cast("double")
        for name, condition in conditions.items()
    }
    return loans.agg(*alias_columns(counts)).unpivot(
        [], list(counts), "metric", "value"
    )


def column_parse_profile(records: DataFrame) -> DataFrame:
    """Count blank, unparseable, parsed and distinct parsed values for each loan column."""
    require_columns(records.columns)
    value_counts = (
        _unpivot_fields(records).groupBy("field", "blank", "text", "number").count()
    )
    field_spine = records.sparkSession.range(len(LOAN_FIELDS), numPartitions=1).toDF(
        "field"
    )
    is_populated = ~F.col("blank")
    is_parsed = F.col("text").isNotNull() | F.col("number").isNotNull()
    measures = alias_columns(
        blank_values=or_zero(sum_if("blank", "count")),
        unreadable_values=or_zero(sum_if(is_populated & ~is_parsed, "count")),
        readable_values=or_zero(sum_if(is_populated & is_parsed, "count")),
        distinct_values=F.count_if(is_populated & is_parsed),
    )
    column_name = F.lit(list(LOAN_COLUMNS))[F.col("field")].alias("column_name")
    return (
        union_by_name([value_counts, field_spine]).groupBy(column_name).agg(*measures)
    )


def _unpivot_fields(records: DataFrame) -> DataFrame:
    """Unpivot fields into index, blank flag and ``text`` or (for amounts and months) ``number``."""
    typed = records.select(
        *alias_columns(typed_record()),
        *[is_blank(field.source).alias(f"{field.name}_blank") for field in LOAN_FIELDS],
    )
    dtypes = dict(typed.dtypes)
    stack_args = []
    for index, field in enumerate(LOAN_FIELDS):
        value = (
            F.unix_date(field.name)
            if dtypes[field.name] == "date"
            else F.col(field.name)
        )
        is_text = dtypes[field.name] == "string"
        text, number = (value, None) if is_text else (None, value.cast("double"))
        stack_args += [
            F.lit(index),
            F.col(f"{field.name}_blank"),
            F.lit(text),
            F.lit(number),
        ]
    fields = F.stack(F.lit(len(LOAN_FIELDS)), *stack_args)
    return typed.select(fields.alias("field", "blank", "text", "number"))


def observation_month_audit(
    loans: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Infer an extract's observation month and count records with inconsistent dates.

    Loans are pre-aggregated to at most three rows per issue month, so a single scan both finds the
    latest operational date and compares every loan with it.
    """
    open_until = F.when(is_open(), F.col("contractual_maturity_date")).alias(
        "open_until"
    )
    monthly_stats = loans.groupBy("issue_date", open_until).agg(
        F.count("*").alias("records"),
        F.max("last_payment_date").alias("paid"),
        F.max("last_credit_pull_date").alias("pulled"),
        F.count_if(F.col("last_payment_date") < F.col("issue_date")).alias(
            "paid_early"
        ),
    )
    latest_activity_date = F.max(F.greatest("paid", "pulled")).over(
        Window.partitionBy()
    )
    observed_month = F.col("observed")
    return monthly_stats.withColumn("observed", latest_activity_date).agg(
        *alias_columns(
            latest_issue_month=F.max("issue_date"),
            latest_payment_month=F.max("paid"),
            latest_credit_pull_month=F.max("pulled"),
            inferred_observation_month=F.max(observed_month),
            matches_policy=F.max(observed_month).eqNullSafe(
                policy.source_observation_date
            ),
            issued_after_observation=or_zero(
                sum_if(F.col("issue_date") > observed_month, "records")
            ),
            paid_before_issue=or_zero(F.sum("paid_early")),
            open_past_maturity=or_zero(
                sum_if(F.col("open_until") < observed_month, "records")
            ),
        )
    )
