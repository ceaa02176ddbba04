"""Registry of streaming jobs, keyed by name."""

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

JOBS: dict[str, type[StreamJob]] = {
    "file-intake": FileIntake,
    "loan-ingest": LoanIngest,
    "vintages": VintageMonitor,
    "current-loans": CurrentLoans,
    "status-history": StatusHistory,
    "segment-losses": SegmentLosses,
    "open-book": OpenBookMonitor,
    "feed-controls": FeedControls,
    "update-scoring": UpdateScoring,
    "charge-off-windows": ChargeOffWindows,
    "arrears-episodes": ArrearsEpisodes,
    "saved-scenarios": SavedScenarios,
    "scenario-pricing": ScenarioPricing,
}
