"""Date expressions for journals and weeks (weeks run Sunday to Saturday)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter day name, e.g. 'Mon'.
DAY_NAME_FORMAT = "EEE"
# A journal's title line and the stem of its file name, e.g. '20240108 - Mon'.
JOURNAL_TITLE_FORMAT = "yyyyMMdd - EEE"
JOURNAL_SUFFIX = ".md"
# English day abbreviations, Monday first (Python's weekday() order).
ENGLISH_DAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(d: str | Column) -> Column:
    """The Sunday on or before the date (``dayofweek`` is 1 for Sunday)."""
    d = _c(d)
    return F.date_sub(d, F.dayofweek(d) - 1)


def day_name(d: str | Column) -> Column:
    return F.date_format(_c(d), DAY_NAME_FORMAT)


def journal_title(d: str | Column) -> Column:
    return F.date_format(_c(d), JOURNAL_TITLE_FORMAT)


def journal_file_name(d: str | Column) -> Column:
    return F.concat(journal_title(d), F.lit(JOURNAL_SUFFIX))


def title_of(day: dt.date) -> str:
    """Python-side title of a parameter date, e.g. date(2024, 3, 13) -> '20240313 - Wed'."""
    return day.strftime("%Y%m%d - ") + ENGLISH_DAYS[day.weekday()]


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
