"""Match date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    get,
    lit,
    month,
    quarter,
    when,
    year,
)

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Day names starting with Sunday, and their padded width in the date dimension.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DAY_NAME_WIDTH = 9


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for other formats and invalid dates."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def day_of_week(date: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date) - 1


def is_weekend(date: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return day_of_week(date).isin(0, 6)


def calendar_attributes(date: Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns, keyed by name."""
    padded_names = lit([name.ljust(DAY_NAME_WIDTH) for name in DAY_NAMES])
    return {
        "day": dayofmonth(date),
        "month": month(date),
        "year": year(date),
        "quarter": quarter(date),
        "day_of_week": day_of_week(date),
        "day_name": get(padded_names, day_of_week(date)),
        "is_weekend": is_weekend(date),
    }
