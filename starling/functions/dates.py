"""Day numbers and calendar parts.

Arrival and departure days are counted from 1960-01-01 (day 20545 is 2016-04-01).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, functions as F

EPOCH = datetime.date(1960, 1, 1)


def epoch_days_to_date(days: Column) -> Column:
    """Date of a day number (an integer column)."""
    return F.date_add(F.lit(EPOCH), days)


def date_to_epoch_days(date: Column) -> Column:
    """Day number of a date."""
    return F.datediff(date, F.lit(EPOCH))


def parse_date(text: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to date with an exact pattern; text that is not a valid date gives NULL."""
    return F.try_to_date(text, pattern)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Year, month, day and weekday (Sunday 1 through Saturday 7)."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.dayofweek(date),
    }
