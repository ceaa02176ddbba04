"""Loan ID uniqueness and cash reconciliation checks, run on delivered files before a build."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import broken_rules, alias_columns, or_zero
from loanbook.operators.fact import classify_loans, is_cash_break
from loanbook.operators.joins import broadcast_if_small, union_by_name
from loanbook.sources.deliveries import check_headers, file_entries, parse_loan_records
from loanbook.storage.scratch import materialize


def source_file_controls(files: DataFrame) -> DataFrame:
    """Count the duplicate IDs and cash breaks that would fail a build, per valid file.

    The number of IDs shared with other files is the file's distinct IDs minus those exclusive to
    it. This needs only aggregations, regardless of how many files contain an ID.
    """
    loan_id = F.col("loan_id")
    # Row 0 has no ID and is not counted, but keeps files with no records in the output.
    entries = file_entries(check_headers(files), F.col("valid"), keep=["valid"])
    is_record = F.col("record_number") > 0
    id_counts = materialize(
        classify_loans(entries, keep=["file_path", "valid", "record_number"])
        .filter("valid")
        .groupBy("file_path", loan_id)
        .agg(
            *alias_columns(
                records=F.count_if(is_record), cash_breaks=F.count_if(is_cash_break())
            )
        )
    )
    exclusive_ids = (
        id_counts.filter(loan_id.isNotNull())
        .groupBy(loan_id)
        .agg(*alias_columns(files=F.count("*"), file_path=F.min("file_path")))
        .filter(F.col("files") == 1)
        .select("file_path", F.lit(True).alias("is_own_id"))
    )

    record_count = or_zero(F.sum("records"))
    blank_id_count = or_zero(F.sum(F.when(loan_id.isNull(), F.col("records"))))
    violation_counts = {
        "duplicate_ids": record_count - blank_id_count - F.count(loan_id),
        "cash_breaks": or_zero(F.sum("cash_breaks")),
        "ids_in_other_files": F.count(loan_id) - F.count("is_own_id"),
    }
    return (
        union_by_name([id_counts, exclusive_ids])
        .groupBy("file_path")
        .agg(
            *alias_columns(
                records=record_count, blank_ids=blank_id_count, **violation_counts
            )
        )
        .withColumn("passed", F.greatest(*violation_counts) == 0)
    )


def source_record_exceptions(files: DataFrame) -> DataFrame:
    """Return the records that would fail a build, so that their senders can correct them.

    The first record per ID, by file path and record number, is the original; others are duplicates.
    """
    record_key = F.struct("file_path", "record_number")
    records = materialize(
        classify_loans(
            parse_loan_records(files), keep=["file_path", "record_number"]
        ).select(
            "file_path", "record_number", "loan_id", is_cash_break().alias("cash_break")
        )
    )
    duplicate_ids = (
        records.dropna(subset="loan_id")
        .groupBy("loan_id")
        .agg(*alias_columns(original=F.min(record_key), records=F.count("*")))
        .filter(F.col("records") > 1)
    )
    duplicate_of = F.when(F.col("original") != record_key, F.col("original"))
    reasons = broken_rules(
        {"cash_break": F.col("cash_break"), "repeated_id": duplicate_of.isNotNull()}
    )
    return (
        records.join(broadcast_if_small(duplicate_ids), "loan_id", "left")
        .select(
            "file_path",
            "record_number",
            "loan_id",
            reasons.alias("reasons"),
            duplicate_of["file_path"].alias("first_file_path"),
            duplicate_of["record_number"].alias("first_record_number"),
        )
        .filter(F.size("reasons") > 0)
    )
