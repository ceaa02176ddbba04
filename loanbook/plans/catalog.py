"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanbook.plans import (
    exposure,
    history,
    intake,
    loans,
    losses,
    modelling,
    publishing,
    segments,
    servicing,
    streams,
)
from loanbook.settings import Settings

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    intake,
    loans,
    history,
    segments,
    exposure,
    losses,
    publishing,
    servicing,
    streams,
    modelling,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def run_query(
    name: str, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Run the named query, passing ``settings`` if it accepts them (raw-text queries do not)."""
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, data_dir, settings)
    return query(spark, data_dir)
