"""Queries on the open book as of the extract date."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.operators import open_book, runoff
from loanbook.plans.inputs import read_loans
from loanbook.settings import DEFAULT_SETTINGS, Settings


def open_book_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize current, delinquent and defaulted exposure, with weighted rate and seasoning."""
    return open_book.open_book_summary(read_loans(spark, data_dir, settings))


def open_book_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate exposure and delinquency by grade, status, term, purpose and state."""
    return open_book.open_book_segments(read_loans(spark, data_dir, settings))


def delinquency_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the grades with the lowest and highest delinquent share of exposure."""
    grades = open_book.open_book_segments(
        read_loans(spark, data_dir, settings), ["grade"]
    )
    return open_book.delinquency_spread(grades)


def exposure_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure exposure concentration across the loans in each state."""
    return open_book.exposure_concentration(read_loans(spark, data_dir, settings))


def delinquent_watchlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the 25 largest delinquent loans per state, to prioritize for collections."""
    return open_book.delinquent_watchlist(read_loans(spark, data_dir, settings))


def open_book_runoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project monthly balance, principal and interest per grade, assuming payment on schedule."""
    return runoff.open_book_runoff(
        read_loans(spark, data_dir, settings), settings.policy
    )
