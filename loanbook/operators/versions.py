"""Loan version history, built from extract records and updates.

Versions are ordered by date, then extract before updates, then by source position or update ID.
The book as of a date holds each loan's latest version on or before that date. Records with a blank
ID are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import broken_rules, alias_columns
from loanbook.functions.parsing import is_blank
from loanbook.operators.fact import classify_loans
from loanbook.operators.joins import broadcast_if_small
from loanbook.policy import STANDARD_POLICY, Policy
from loanbook.schema import LOAN_COLUMNS, LOAN_FIELDS, typed_record

VERSION_COLUMNS = ("as_of_date", "is_update", "sequence")
HISTORY_FIELDS = ("loan_status", "grade", "outstanding_principal")


def version_order() -> Column:
    """Return a sort key that orders a loan's versions from earliest to latest."""
    return F.struct(*VERSION_COLUMNS)


def _to_versions(records: DataFrame, **version_columns: Column | str) -> DataFrame:
    with_id = records.filter(~is_blank("id"))
    return with_id.select(
        F.trim("id").alias("loan_id"), *alias_columns(version_columns), *LOAN_COLUMNS
    )


def extract_versions(extract: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Convert extract records to unparsed versions as of the source observation date."""
    as_of_date = F.lit(policy.source_observation_date)
    return _to_versions(
        extract, as_of_date=as_of_date, is_update=F.lit(False), sequence="source_pos"
    )


def update_versions(updates: DataFrame) -> DataFrame:
    """Convert update feed rows to unparsed versions.

    A replayed update is harmless because it has the same sort key as the original.
    """
    return _to_versions(
        updates, as_of_date="as_of_date", is_update=F.lit(True), sequence="update_id"
    )


def union_versions(
    extract: DataFrame, updates: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    return extract_versions(extract, policy).unionByName(update_versions(updates))


def typed_versions(
    versions: DataFrame, fields: Sequence[str], policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Replace the versions' raw string columns with the requested typed fact columns."""
    loans = classify_loans(versions, policy, keep=VERSION_COLUMNS)
    return loans.select("loan_id", *VERSION_COLUMNS, *fields)


def latest_versions(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest version for each loan, or for each loan and ``per`` column combination.

    Spark applies the rank filter both before and after the shuffle, so each task shuffles only one
    version per key, even for heavily updated loans.
    """
    recency_window = Window.partitionBy("loan_id", *per).orderBy(
        *map(F.desc, VERSION_COLUMNS)
    )
    ranked = versions.withColumn("_recency", F.row_number().over(recency_window))
    return ranked.filter(F.col("_recency") == 1).drop("_recency")


def deduplicate_extract(
    extract: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return each loan's last record in the extract as an unparsed version.

    Duplicate IDs are rare, so they are found from the keys alone to avoid shuffling full records.
    """
    versions = extract_versions(extract, policy)
    duplicate_ids = (
        versions.groupBy("loan_id")
        .agg(*alias_columns(_last=F.max("sequence"), _records=F.count("*")))
        .filter(F.col("_records") > 1)
    )
    return (
        versions.join(broadcast_if_small(duplicate_ids), "loan_id", "left")
        .filter(F.col("sequence") == F.coalesce("_last", "sequence"))
        .drop("_last", "_records")
    )


def mark_period_starts(versions: DataFrame) -> DataFrame:
    """Keep each loan's latest version per day and set ``valid_from`` on status or grade changes.

    The result can be unioned with new versions and marked again, so late-arriving updates can
    split or merge periods. The window processes at most one row per loan and calendar day.
    """
    date_window = Window.partitionBy("loan_id").orderBy("as_of_date")
    tracked_fields = F.struct("loan_status", "grade")
    starts_period = ~tracked_fields.eqNullSafe(F.lag(tracked_fields).over(date_window))
    return (
        latest_versions(versions, per=["as_of_date"])
        .withColumn("valid_from", F.when(starts_period, F.col("as_of_date")))
        .withColumn(
            "valid_to", F.expr("lead(valid_from) IGNORE NULLS").over(date_window)
        )
    )


def status_periods(marked_versions: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per period from :func:`mark_period_starts`.

    ``valid_to`` is exclusive.
    """
    return marked_versions.filter(F.col("valid_from").isNotNull()).select(
        "loan_id",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "loan_status",
        "grade",
        F.col("outstanding_principal").alias("opening_balance"),
    )


def book_version_diff(
    versions: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return loans added or changed between the book as of the extract date and the latest book.

    Fields are compared after parsing, so formatting differences are ignored. Only a loan with a
    later version can differ, so the rest of the old book is neither shuffled nor parsed.
    """
    compared_fields = [field for field in LOAN_FIELDS if field.name != "loan_id"]
    values = F.struct(
        *[typed_record()[field.name].alias(field.name) for field in compared_fields]
    )
    is_after_extract = F.col("as_of_date") > policy.source_observation_date
    new_versions = versions.filter(is_after_extract)
    updated_ids = broadcast_if_small(new_versions.select("loan_id").distinct())
    old_versions = versions.filter(~is_after_extract).join(
        updated_ids, "loan_id", "left_semi"
    )
    new_book = latest_versions(new_versions).select("loan_id", values.alias("new"))
    old_book = latest_versions(old_versions).select("loan_id", values.alias("old"))

    old, new = F.col("old"), F.col("new")
    changed_columns = broken_rules(
        {
            field.source: ~old[field.name].eqNullSafe(new[field.name])
            for field in compared_fields
        }
    )
    return (
        new_book.join(old_book, "loan_id", "left")
        .filter(~old.eqNullSafe(new))
        .select(
            "loan_id",
            *alias_columns(
                change_type=F.when(old.isNull(), "added").otherwise("changed"),
                changed_columns=F.when(old.isNull(), F.array()).otherwise(
                    changed_columns
                ),
                old_status=old["loan_status"],
                new_status=new["loan_status"],
                old_balance=old["outstanding_principal"],
                new_balance=new["outstanding_principal"],
            ),
        )
    )
