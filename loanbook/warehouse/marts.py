"""Definitions of the eleven marts: names, key columns and export sort order."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Mart(NamedTuple):
    """A mart's name, key columns, and the SQL expressions to sort by before the key."""

    name: str
    key: tuple[str, ...] = ()
    sort_first: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"mart_{self.name}"

    def sort_keys(self) -> list[Column]:
        """Return the expressions to sort by, ascending with nulls last. The key breaks all ties."""
        return [F.expr(expression) for expression in (*self.sort_first, *self.key)]


_SEGMENT = ("segment_type", "segment_value")
_RISKIEST_FIRST = ("segment_type", "-default_rate")

MARTS = {
    mart.name: mart
    for mart in (
        Mart("data_quality_summary", ("metric",)),
        Mart("executive_summary"),
        Mart("vintage_performance", ("population_scope", "issue_year")),
        Mart("segment_performance", _SEGMENT, _RISKIEST_FIRST),
        Mart("credit_economics_summary"),
        Mart("segment_economics", _SEGMENT, _RISKIEST_FIRST),
        Mart("open_book_summary"),
        Mart(
            "open_book_segments",
            _SEGMENT,
            ("segment_type", "-round(outstanding_exposure, 2)"),
        ),
        Mart(
            "expected_loss_scenarios",
            ("scenario_key", "issue_year", "grade", "loan_status"),
        ),
        Mart("expected_loss_summary", ("scenario_key",), ("pd_multiplier",)),
        Mart("reconciliation_checks", ("check_name",)),
    )
}


def row_key(marts: Mapping[str, Mart], table_name: Column, values: Column) -> Column:
    """Build an exported row's ``|``-delimited key from its map of string ``values``."""
    key_columns = F.create_map(
        *[
            item
            for name, mart in marts.items()
            for item in (F.lit(name), _key_names(mart))
        ]
    )
    return F.array_join(
        F.transform(key_columns[table_name], lambda column: values[column]), "|", ""
    )


def _key_names(mart: Mart) -> Column:
    return F.lit(list(mart.key)).cast("array<string>")
