"""Credit policy: the dates, status classes, smoothing weights and stress scenarios of a run."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, fields
from datetime import date
from typing import Any

from loanbook.errors import InvalidSettings

# Loan status values from the servicing system. Delinquent statuses are in ascending severity.
CURRENT = "Current"
DEFAULT = "Default"
DELINQUENT = ("In Grace Period", "Late (16-30 days)", "Late (31-120 days)")
CHARGED_OFF = ("Charged Off", "Does not meet the credit policy. Status:Charged Off")
REPAID = ("Fully Paid", "Does not meet the credit policy. Status:Fully Paid")

HIGH_RISK_GRADES = ("E", "F", "G")
BASELINE = "baseline"

# Models are trained on loans issued through this year, tuned on the next and tested on later years.
LAST_TRAINING_YEAR = 2013


@dataclass(frozen=True)
class Policy:
    """Loan classification rules and weights for smoothing grade benchmarks toward portfolio priors.

    ``snapshot_date`` is the maturity cutoff and ``source_observation_date`` is the extract's as-of
    date. Status classes may overlap: a ``Default`` loan with a balance is both resolved and open.
    """

    snapshot_date: date = date(2018, 12, 31)
    source_observation_date: date = date(2019, 4, 1)
    default_statuses: tuple[str, ...] = (*CHARGED_OFF, DEFAULT)
    non_default_statuses: tuple[str, ...] = REPAID
    delinquent_statuses: tuple[str, ...] = DELINQUENT
    charged_off_statuses: tuple[str, ...] = CHARGED_OFF
    open_statuses: tuple[str, ...] = (CURRENT, *DELINQUENT, DEFAULT)
    fallback_lgd: float = 0.60
    pd_smoothing_observations: int = 100
    lgd_smoothing_exposure: float = 1_000_000.0

    def __post_init__(self) -> None:
        if not 0 < self.fallback_lgd <= 1:
            raise InvalidSettings(
                f"fallback_lgd must lie in (0, 1], not {self.fallback_lgd}"
            )
        if not 0 < self.lgd_smoothing_exposure < math.inf:
            raise InvalidSettings("lgd_smoothing_exposure must be finite and above 0")
        if not 0 <= self.pd_smoothing_observations < math.inf:
            raise InvalidSettings("pd_smoothing_observations must be at least 0")

    @property
    def eligible_statuses(self) -> tuple[str, ...]:
        """Statuses of resolved loans, both default and non-default."""
        return (*self.default_statuses, *self.non_default_statuses)

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> "Policy":
        """Build a policy from TOML or JSON values, using defaults for missing settings."""
        defaults = {field.name: field.default for field in fields(cls)}
        if unknown_keys := sorted(values.keys() - defaults.keys()):
            raise InvalidSettings(f"unknown policy settings: {', '.join(unknown_keys)}")
        return cls(
            **{
                name: _coerce_setting(defaults[name], name, value)
                for name, value in values.items()
            }
        )

    def to_mapping(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict accepted by :meth:`from_mapping`."""
        return {
            name: value.isoformat() if isinstance(value, date) else value
            for name, value in asdict(self).items()
        }


def _coerce_setting(default: Any, name: str, value: Any) -> Any:
    """Convert a setting to the type of its default."""
    if isinstance(default, tuple) and isinstance(value, str):
        raise InvalidSettings(f"{name} must be a list of statuses")
    try:
        return (
            date.fromisoformat(str(value))
            if isinstance(default, date)
            else type(default)(value)
        )
    except (TypeError, ValueError, OverflowError) as error:
        raise InvalidSettings(f"cannot read {name}: {error}") from error


@dataclass(frozen=True)
class Scenario:
    """A stress scenario that scales every probability of default by ``pd_multiplier``."""

    key: str
    name: str
    pd_multiplier: float

    def __post_init__(self) -> None:
        if not 0 < self.pd_multiplier < math.inf:
            raise InvalidSettings(
                f"scenario {self.key!r} needs a finite multiplier above 0"
            )


def validate_scenarios(scenarios: Iterable[Scenario]) -> None:
    """Raise ``InvalidSettings`` if the baseline scenario is missing or a key is duplicated."""
    keys = [scenario.key for scenario in scenarios]
    if BASELINE not in keys:
        raise InvalidSettings(f"no scenario has the key {BASELINE!r}")
    if len(set(keys)) < len(keys):
        raise InvalidSettings("scenario keys must be unique")


STANDARD_POLICY = Policy()

# Fallback scenarios, used when none are configured.
STANDARD_SCENARIOS = (
    Scenario(BASELINE, "Baseline", 1.00),
    Scenario("moderate", "Moderate Deterioration", 1.25),
    Scenario("severe", "Severe Deterioration", 1.50),
)
