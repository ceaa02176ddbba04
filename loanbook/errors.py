"""Exceptions raised by loanbook jobs."""

from collections.abc import Iterable


class LoanBookError(Exception):
    """Base class for errors that prevent a job from running or publishing."""


class InvalidSettings(LoanBookError, ValueError):
    """A policy, scenario or job setting is out of range."""


class InvalidSource(LoanBookError, ValueError):
    """A source is missing, lacks a required column or fails checksum verification."""


class MissingOutput(LoanBookError, FileNotFoundError):
    """A required output of an upstream job is missing."""


class PublicationBlocked(LoanBookError):
    """A build cannot be published; ``reasons`` lists the failing checks or tables."""

    def __init__(self, output: str, reasons: Iterable[str]) -> None:
        self.reasons = tuple(reasons)
        super().__init__(f"{output} blocked by: {', '.join(self.reasons)}")
