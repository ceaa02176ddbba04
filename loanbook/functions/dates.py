"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook.functions.columns import ColumnOrName

_SECONDS_PER_DAY = 86_400


def calendar_months(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries between two dates; negative if ``end`` is in an earlier month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
