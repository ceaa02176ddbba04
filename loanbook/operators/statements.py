"""Template rendering and metric formatting for the credit review."""

from functools import partial
from string import Formatter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.columns import alias_columns
from loanbook.functions.formatting import (
    format_count,
    format_decimal,
    format_money,
    format_percent,
)

_FORMATTERS = {
    "money": format_money,
    "percent": format_percent,
    "count": format_count,
    "decimal": format_decimal,
    "tenths": partial(format_decimal, decimals=1),
}


def render_template(template: str) -> Column:
    """Render a template for each row.

    ``{column:style}`` formats a number and ``{column}`` inserts text. Nulls render as ``n/a``.
    """
    parts = []
    for text, column, style, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if column:
            value = (
                _FORMATTERS[style](column)
                if style
                else F.translate(column, "\r\n", "  ")
            )
            parts.append(F.coalesce(value, F.lit("n/a")))
    return F.concat(*parts)


def template_values(template: str) -> Column:
    """Map the column name of each numeric placeholder in a template to its unformatted value."""
    columns = dict.fromkeys(
        column for _, column, style, _ in Formatter().parse(template) if style
    )
    return F.map_from_arrays(
        F.lit(list(columns)), F.array(*columns).cast("array<double>")
    )


def change_direction() -> Column:
    """Label a scenario's change in expected loss as ``increase``, ``decrease`` or ``none``."""
    change = F.col("expected_loss_change")
    return (
        F.when(change > 0, "increase")
        .when(change < 0, "decrease")
        .when(change == 0, "none")
    )


def scenario_statements(summary: DataFrame) -> DataFrame:
    """Format the expected-loss summary for the review, ranked by ascending PD multiplier."""
    return summary.select(
        "scenario_key",
        *alias_columns(
            position=F.row_number().over(
                Window.orderBy("pd_multiplier", "scenario_key")
            ),
            loss_text=format_money("expected_loss"),
            rate_text=format_percent("expected_loss_rate"),
            pd_text=format_percent("exposure_weighted_pd"),
            lgd_text=format_percent("exposure_weighted_lgd"),
            change_text=format_money("expected_loss_change"),
            relative_change_text=format_percent("expected_loss_relative_change"),
            direction=change_direction(),
        ),
    )
