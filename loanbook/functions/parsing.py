"""Lenient parsers for raw string loan fields. Malformed values become null instead of raising.

These run on every field of every record, so they avoid regular expressions and cast only once.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName, as_column

_MONTH_PREFIXES = "jan-,feb-,mar-,apr-,may-,jun-,jul-,aug-,sep-,oct-,nov-,dec-"


def is_blank(field: ColumnOrName) -> Column:
    """Return whether a field is null, empty or only spaces."""
    return F.coalesce(F.trim(field) == "", F.lit(True))


def blank_to_null(field: ColumnOrName) -> Column:
    """Trim spaces and return null if the result is empty."""
    trimmed = F.trim(field)
    return F.when(trimmed != "", trimmed)


def parse_text(field: ColumnOrName) -> Column:
    """Trim spaces. An empty field becomes null; a field of only spaces becomes an empty string."""
    return F.when(as_column(field) != "", F.trim(field))


def parse_code(field: ColumnOrName) -> Column:
    """Trim and uppercase a code, such as a grade or state."""
    return F.upper(parse_text(field))


def parse_label(field: ColumnOrName) -> Column:
    """Trim and lowercase a label, such as a loan purpose."""
    return F.lower(parse_text(field))


def parse_number(field: ColumnOrName) -> Column:
    """Parse a finite decimal string, with optional sign, point and exponent, as a double."""
    field = as_column(field)
    # The cast alone also accepts NaN, inf, 12d, 0x1p3 and leading or trailing control characters.
    is_decimal = (
        (F.ltrim(field) >= "+")
        & F.lit("0123456789.").contains(F.substring(F.rtrim(field), -1, 1))
        & ~field.contains("x")
        & ~field.contains("X")
    )
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    finite_value = F.nanvl(field.try_cast("double") % math.inf, F.lit(None))
    return F.when(is_decimal, finite_value)


def parse_percent(field: ColumnOrName) -> Column:
    """Strip all ``%`` signs and parse as a number; ``13.5%`` gives 13.5."""
    return parse_number(F.replace(field, F.lit("%")))


def parse_term(field: ColumnOrName) -> Column:
    """Extract the first supported loan term (36 or 60) found anywhere in the string."""
    sixty_comes_first = F.substring_index(field, "36", 1).contains("60")
    return F.when(sixty_comes_first, 60).when(as_column(field).contains("36"), 36)


def parse_month(field: ColumnOrName) -> Column:
    """Parse ``Mon-YYYY`` or ``Mon-YY`` to the first of the month; two-digit years are 1969-2068."""
    text = F.trim(field)
    month = F.find_in_set(F.lower(F.substring(text, 1, 4)), F.lit(_MONTH_PREFIXES))
    year = F.substring(text, 5, 4)
    length = F.octet_length(text)
    century = F.when((length == len("Mon-YYYY")) & ~text.endswith("0000"), "").when(
        length == len("Mon-YY"), F.when(year >= "69", "19").otherwise("20")
    )
    # The cast returns null for a non-numeric year or an unknown month name (month 0).
    return F.concat(century, year, F.lit("-"), month.cast("string")).try_cast("date")
