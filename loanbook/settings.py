"""Policy, scenarios and paths from a TOML file; ``config/standard.toml`` shows every setting."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any
from urllib.parse import urlparse

from loanbook.errors import InvalidSettings
from loanbook.policy import (
    STANDARD_POLICY,
    STANDARD_SCENARIOS,
    Policy,
    Scenario,
    validate_scenarios,
)


@dataclass(frozen=True)
class Settings:
    policy: Policy = STANDARD_POLICY
    scenarios: tuple[Scenario, ...] = STANDARD_SCENARIOS
    paths: Mapping[str, str] = field(default_factory=dict)
    # True if scenarios were configured explicitly, overriding the data directory's scenario table.
    lists_scenarios: bool = field(default=False, compare=False)


DEFAULT_SETTINGS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Read and validate a settings file, using defaults for any omitted settings.

    Each ``[scenarios.<key>]`` section defines a scenario. ``[paths]`` holds command-line defaults,
    with relative paths resolved against the file's directory. Policy settings may be top-level or
    grouped under any other section name.
    """
    try:
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InvalidSettings(f"cannot read {path}: {error}") from error

    folder = Path(path).resolve().parent
    paths = {
        name: _resolve_path(folder, name, value)
        for name, value in config.pop("paths", {}).items()
    }
    scenario_configs = config.pop("scenarios", {})
    scenarios = (
        tuple(_parse_scenario(*entry) for entry in scenario_configs.items())
        or STANDARD_SCENARIOS
    )
    validate_scenarios(scenarios)
    policy_values = {}
    for name, value in config.items():
        policy_values.update(value if isinstance(value, dict) else {name: value})
    return Settings(
        Policy.from_mapping(policy_values), scenarios, paths, bool(scenario_configs)
    )


def _resolve_path(folder: Path, name: str, value: Any) -> str:
    if not isinstance(value, str):
        raise InvalidSettings(f"the path {name!r} must be text")
    return value if urlparse(value).scheme else str(folder / value)


def _parse_scenario(key: str, section: dict[str, Any]) -> Scenario:
    multiplier = section.get("pd_multiplier")
    if not isinstance(multiplier, int | float):
        raise InvalidSettings(f"scenario {key!r} needs a number as its pd_multiplier")
    return Scenario(key, section.get("display_name", key), float(multiplier))
