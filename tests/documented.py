"""The documented key and schema of each query, parsed from ``docs/columns.md``."""

import re
from pathlib import Path

from pyspark.sql import DataFrame

_COLUMN_DOCS = (Path(__file__).parents[1] / "docs" / "columns.md").read_text()
_SCHEMA_ROWS = re.findall(
    r"^\| `(\w+)` \| `(.*)` \| `(.*)` \|$", _COLUMN_DOCS, re.MULTILINE
)
DOCUMENTED_SCHEMAS = {name: (key, columns) for name, key, columns in _SCHEMA_ROWS}


def assert_schema_and_unique_key(
    df: DataFrame, rows: list[dict], key: str, schema: str
) -> None:
    """Assert that column names, types and order match ``schema`` and that the key is unique."""
    assert ", ".join(map(" ".join, df.dtypes)) == schema
    keys = {
        tuple(row[column] for column in key.split(", ") if column != "none")
        for row in rows
    }
    assert len(keys) == len(rows)
