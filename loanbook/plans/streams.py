"""Queries that backfill a streaming job from a full table and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from loanbook.settings import DEFAULT_SETTINGS, Settings
from loanbook.storage.scratch import make_scratch_folder
from loanbook.streaming.book import CurrentLoans, StatusHistory
from loanbook.streaming.book_marts import OpenBookMonitor, SegmentLosses
from loanbook.streaming.extract import LoanIngest, VintageMonitor
from loanbook.streaming.feed import (
    ArrearsEpisodes,
    ChargeOffWindows,
    FeedControls,
    UpdateScoring,
)
from loanbook.streaming.file_intake import FileIntake
from loanbook.streaming.job import StreamJob
from loanbook.streaming.requests import SavedScenarios, ScenarioPricing


def _backfill(
    spark: SparkSession, data_dir: str, settings: Settings, kind: type[StreamJob]
) -> DataFrame:
    job = kind.from_tables(
        spark, data_dir, make_scratch_folder(spark, "stream"), settings.policy
    )
    return job.backfill(data_dir)


def merge_loan_updates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the feed into the extract in micro-batches and return the current loan table."""
    return _backfill(spark, data_dir, settings, CurrentLoans)


def loan_status_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an SCD Type 2 history of loan status and grade, handling late-arriving updates."""
    return _backfill(spark, data_dir, settings, StatusHistory)


def refresh_segment_losses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update defaults and losses by segment from the feed."""
    return _backfill(spark, data_dir, settings, SegmentLosses)


def saved_scenarios_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert saved what-if scenarios, keeping the latest valid revision of each."""
    return _backfill(spark, data_dir, settings, SavedScenarios)


def stream_file_intake(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Ingest incoming files, deduplicating by content and counting duplicate deliveries."""
    return _backfill(spark, data_dir, settings, FileIntake)


def stream_loan_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse and classify incoming records and write them exactly once."""
    return _backfill(spark, data_dir, settings, LoanIngest)


def stream_vintage_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update default rates by vintage as extract records arrive."""
    return _backfill(spark, data_dir, settings, VintageMonitor)


def stream_open_book(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update open exposure by state and status as feed records arrive."""
    return _backfill(spark, data_dir, settings, OpenBookMonitor)


def stream_expected_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute expected loss for each incoming update under every scenario."""
    return _backfill(spark, data_dir, settings, UpdateScoring)


def stream_feed_controls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count feed replays, late rows, blank IDs and cash reconciliation breaks by arrival date."""
    return _backfill(spark, data_dir, settings, FeedControls)


def stream_arrears_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each loan's arrears episodes, with the most severe status reached."""
    return _backfill(spark, data_dir, settings, ArrearsEpisodes)


def stream_charge_off_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate reported charge-offs by grade over four-week sliding windows."""
    return _backfill(spark, data_dir, settings, ChargeOffWindows)


def stream_scenario_pricing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the expected loss or rejection reason for each what-if request."""
    return _backfill(spark, data_dir, settings, ScenarioPricing)
