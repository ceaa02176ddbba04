"""Conversions between configured stress scenarios and DataFrame rows."""

import json
from collections.abc import Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.policy import Scenario

SCENARIO_COLUMNS = ("scenario_key", "scenario_name", "pd_multiplier")
_SCENARIO_ARRAY_TYPE = (
    "array<struct<scenario_key:string,scenario_name:string,pd_multiplier:double>>"
)


def scenarios_from_table(df: DataFrame) -> tuple[Scenario, ...]:
    """Collect and validate scenarios, which are configuration and do not grow with loan volume."""
    return tuple(
        Scenario(*row) for row in sorted(df.select(*SCENARIO_COLUMNS).collect())
    )


def _scenarios_literal(scenarios: Sequence[Scenario]) -> Column:
    """Inline scenarios from one JSON literal to keep the query plan small regardless of count."""
    records = [dict(zip(SCENARIO_COLUMNS, astuple(scenario))) for scenario in scenarios]
    return F.inline(F.from_json(F.lit(json.dumps(records)), _SCENARIO_ARRAY_TYPE))


def scenario_dimension(spark: SparkSession, scenarios: Sequence[Scenario]) -> DataFrame:
    """Build a dimension table with one row per scenario."""
    return spark.range(1, numPartitions=1).select(_scenarios_literal(scenarios))


def explode_scenarios(df: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Explode each input row into one row per scenario, without a join or shuffle."""
    return df.select("*", _scenarios_literal(scenarios))
