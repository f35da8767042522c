"""Column expressions for the tracker's display fields and time formats.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time format: month/day/year and 24-hour time, seconds dropped.
REPORT_TIME_FORMAT = "MM/dd/yyyy HH:mm"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: str | Column, tz: str = "UTC") -> Column:
    """Unix seconds to a timestamp; NULL stays NULL.

    With a session in UTC the result prints as UTC wall time; another ``tz``
    shifts the wall time into that zone.
    """
    ts = F.timestamp_seconds(col(c))
    if tz.upper() in ("UTC", "Z", "GMT"):
        return ts
    return F.from_utc_timestamp(ts, tz)


def report_time(c: str | Column, tz: str = "UTC") -> Column:
    """Epoch seconds as 'MM/dd/yyyy HH:mm'; NULL stays NULL."""
    return F.date_format(epoch_to_timestamp(c, tz), REPORT_TIME_FORMAT)


def normalized_name(c: str | Column) -> Column:
    """Names compare lower-cased without trailing spaces (case-insensitive collation)."""
    return F.lower(F.rtrim(col(c)))


def is_open_status(status_name: str | Column) -> Column:
    """Open unless the status name is 'closed'; an unknown (NULL) status is open."""
    return ~normalized_name(status_name).eqNullSafe(F.lit("closed"))


def status_letter(status_name: str | Column, status_code: str | Column) -> Column:
    """Upper-cased first letter of the status name, else the whole code as text."""
    return F.upper(
        F.coalesce(F.substring(col(status_name), 1, 1), col(status_code).cast("string"))
    )


def clean_summary(summary: str | Column, width: int = 50) -> Column:
    """Summary without '|' (the snapshot's delimiter), cut to ``width`` characters."""
    return F.substring(F.replace(col(summary), F.lit("|"), F.lit("")), 1, width)


def display_name(realname: str | Column, username: str | Column, width: int = 50) -> Column:
    """Real name, else login; an empty real name stays empty."""
    return F.substring(F.coalesce(col(realname), col(username)), 1, width)


def note_preview(note: str | Column) -> Column:
    """One-line preview: first 200 chars, pipes and CR dropped, LF as space, then 100 chars."""
    head = F.substring(col(note), 1, 200)
    return F.substring(F.translate(head, "\n|\r", " "), 1, 100)
