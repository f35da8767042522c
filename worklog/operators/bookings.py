"""Titles booked on timesheet projects: how projects compare, and words of titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words, the longest runs of letters and digits.
BETWEEN_WORDS = r"[^\p{L}\p{Nd}]+"


def words_of(text: Column) -> Column:
    """The lower-cased words of a text, in order."""
    return F.transform(F.filter(F.split(text, BETWEEN_WORDS), lambda w: w != ""), F.lower)


def booked_on_projects(bookings: DataFrame) -> DataFrame:
    """The bookings that have a project, with ``project`` trimmed and ``project_key``, by which projects compare."""
    trimmed = bookings.withColumn("project", F.trim("project")).where("project <> ''")
    return trimmed.withColumn("project_key", F.lower("project"))
