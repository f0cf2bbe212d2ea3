"""Calendar helpers used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(d: Column | str) -> Column:
    """'yyyy-MM' text of a date, zero padded."""
    return F.date_format(d, "yyyy-MM")


def year_label(d: Column | str) -> Column:
    return F.date_format(d, "yyyy")


def month_of_year_label(d: Column | str) -> Column:
    return F.date_format(d, "MM")


def month_index(d: Column | str) -> Column:
    """Months since year 0: equal for dates of one calendar month, ignoring the day."""
    col = F.col(d) if isinstance(d, str) else d
    return F.year(col).cast("long") * 12 + F.month(col).cast("long")


def month_offset(d: Column | str, start: Column | str) -> Column:
    """Calendar months from `start` to `d`: 12 x year difference + month difference.

    31 January to 1 February is 1; the day of month never matters.
    """
    return month_index(d) - month_index(start)


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from start to end, negative when end is earlier."""
    return F.datediff(end, start).cast("long")
