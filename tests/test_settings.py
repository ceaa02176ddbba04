"""Tests for policy and scenario settings."""

import json
import math
from datetime import date
from pathlib import Path

import pytest

from loanbook.errors import InvalidSettings
from loanbook.operators.scenarios import scenario_dimension, scenarios_from_table
from loanbook.operators.sensitivity import validate_policies
from loanbook.policy import STANDARD_SCENARIOS, Policy, Scenario, validate_scenarios
from loanbook.settings import Settings, load_settings
from loanbook.sources.tables import read_table
from tests.compare import index_by_key


def load_settings_from_text(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    return load_settings(tmp_path / "settings.toml")


def test_standard_config_matches_defaults():
    assert (
        load_settings(Path(__file__).parents[1] / "config" / "standard.toml")
        == Settings()
    )


def test_config_overrides_only_specified_settings(tmp_path):
    settings = load_settings_from_text(
        tmp_path,
        """
        fallback_lgd = 0.5
        [dates]
        snapshot_date = "2016-06-30"
        [scenarios.baseline]
        pd_multiplier = 1
        """,
    )
    assert settings.policy == Policy(snapshot_date=date(2016, 6, 30), fallback_lgd=0.5)
    assert settings.scenarios == (Scenario("baseline", "baseline", 1.0),)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("fallback_lgd = 0", "fallback_lgd"),
        ("fallback_lgd = 60", "fallback_lgd"),
        ("fallback_lgd = nan", "fallback_lgd"),
        ("lgd_smoothing_exposure = 0", "lgd_smoothing_exposure"),
        ("pd_smoothing_observations = -1", "pd_smoothing_observations"),
        ("snapshot_date = 'soon'", "snapshot_date"),
        ("open_statuses = 'Current'", "list of statuses"),
        ("fallback = 0.5", "unknown policy settings: fallback"),
        ("[scenarios.severe]\npd_multiplier = 2", "baseline"),
        ("[scenarios.baseline]\npd_multiplier = 0", "multiplier"),
        ("[scenarios.baseline]\ndisplay_name = 'Base'", "pd_multiplier"),
        ("[paths]\nsource = 3", "must be text"),
        ("not toml", "cannot read"),
    ],
)
def test_invalid_settings_are_rejected(tmp_path, text, complaint):
    with pytest.raises(InvalidSettings, match=complaint):
        load_settings_from_text(tmp_path, text)


def test_scenarios_require_finite_multipliers_and_unique_keys():
    with pytest.raises(InvalidSettings):
        Scenario("endless", "Endless", math.inf)
    with pytest.raises(InvalidSettings, match="unique"):
        validate_scenarios(STANDARD_SCENARIOS * 2)


def test_policy_json_round_trip():
    policy = Policy(snapshot_date=date(2015, 1, 31), open_statuses=())
    assert Policy.from_mapping(json.loads(json.dumps(policy.to_mapping()))) == policy


def test_scenario_table_round_trip(spark):
    assert (
        scenarios_from_table(scenario_dimension(spark, STANDARD_SCENARIOS))
        == STANDARD_SCENARIOS
    )
    assert scenarios_from_table(scenario_dimension(spark, ())) == ()


def test_large_scenario_table_is_not_truncated(spark):
    source_df = spark.range(5_000).selectExpr(
        "string(id) AS scenario_key",
        "'\"é' AS scenario_name",
        "1 / (id + 3) AS pd_multiplier",
    )
    dimension_df = scenario_dimension(spark, scenarios_from_table(source_df))
    assert set(dimension_df.collect()) == set(source_df.collect())


def test_validate_policies_reports_rule_violations(spark, messy_dir):
    results = index_by_key(
        validate_policies(read_table(spark, messy_dir, "risk_policies")), "policy_key"
    )
    assert {key: row.broken_rules for key, row in results.items() if not row.valid} == {
        "undated": ["snapshot_date is set"],
        "negative": ["pd_smoothing_observations is at least 0"],
        "not_numbers": [
            "fallback_lgd is in (0, 1]",
            "lgd_smoothing_exposure is finite and positive",
        ],
    }
