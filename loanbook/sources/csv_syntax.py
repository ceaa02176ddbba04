"""Column expressions for parsing CSV text.

Loan files need per-file headers, splittable reads with multiline fields, and record numbers.
Spark's CSV source supports none of these, so the files are parsed with these expressions instead.
A quote opens a quoted field only when it is the field's first character, so a stray quote cannot
consume subsequent records.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import (
    ColumnOrName,
    as_column,
    with_split_codegen,
    alias_columns,
)
from loanbook.schema import LOAN_COLUMNS

_BYTE_ORDER_MARK = "\ufeff"
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = (
    rf'\G(?:\r?\n)*+(?!\r?\z)((?:[^"\n]++|(?<![^,\n])"{_QUOTED_CONTENT_PATTERN}"?|")*+)'
)
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^,]*+)'
_BLANK_FIELD_PATTERN = rf'(?:"{_WHITESPACE_PATTERN}*+")?+{_WHITESPACE_PATTERN}*+'


def _decode(content: ColumnOrName) -> Column:
    return F.ltrim(as_column(content).cast("string"), F.lit(_BYTE_ORDER_MARK))


def split_records(content: ColumnOrName) -> Column:
    """Split file content into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(_decode(content), F.lit(_RECORD_PATTERN))


def first_record(content: ColumnOrName) -> Column:
    """Return the header record, or an empty string if the file has no records."""
    return F.regexp_extract(_decode(content), _RECORD_PATTERN, 1)


def is_blank_record(record: ColumnOrName) -> Column:
    """Check whether every field in a record is empty or whitespace-only."""
    return as_column(record).rlike(
        rf"\A{_BLANK_FIELD_PATTERN}(?:,{_BLANK_FIELD_PATTERN})*+\z"
    )


def split_fields(record: ColumnOrName, needed: Column | None = None) -> Column:
    """Split a record into fields, preserving quotes and dropping a trailing carriage return.

    If ``needed`` is set, fields beyond that count may be left unsplit in the last element.
    """
    record = as_column(record)
    text = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    simple_split = F.split(text, ",", -1 if needed is None else needed + 1)
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(simple_split)


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape doubled quotes."""
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def header_names(header: ColumnOrName) -> Column:
    """Parse a header record into column names, trimming whitespace."""

    def clean_name(field: Column) -> Column:
        return F.regexp_replace(
            unquote(field), rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
        )

    names = F.transform(split_fields(header), clean_name)
    return F.when(as_column(header) != "", names).otherwise(F.array())


def missing_columns(column_names: ColumnOrName) -> Column:
    """Return the loan columns missing from a header, sorted by name."""
    return F.array_except(F.lit(sorted(LOAN_COLUMNS)), column_names)


def check_header(files: DataFrame, header_record: Column) -> DataFrame:
    """Parse and validate the header, adding ``header``, ``missing_columns`` and ``valid``."""
    return (
        files.withColumn("header", header_record)
        .withColumn("header", header_names("header"))
        .withColumn("missing_columns", missing_columns("header"))
        .withColumn("valid", F.size("missing_columns") == 0)
    )


def column_positions(column_names: ColumnOrName) -> Column:
    """Return the zero-based index of each loan column's first occurrence in a header."""
    return F.transform(
        F.lit(list(LOAN_COLUMNS)),
        lambda name: (F.array_position(column_names, name) - 1).cast("int"),
    )


def parse_loan_columns(records: DataFrame, *keep: str) -> DataFrame:
    """Parse each ``record`` into loan columns using ``positions``. Empty fields become null."""
    fields = split_fields("record", needed=F.array_max("positions") + 1)
    return records.withColumn("fields", fields).select(
        *keep, *alias_columns(_loan_values())
    )


@cache
def _loan_values() -> dict[str, Column]:
    expressions = {}
    for index, name in enumerate(LOAN_COLUMNS):
        field = F.get("fields", F.get("positions", index))
        expressions[name] = F.when((field != "") & (field != '""'), unquote(field))
    return with_split_codegen(expressions)
