"""The combined week log: seven day titles, each followed by that day's token lines.

Callers that hold one log per author and week (rather than journals already
dated) read time entries from it: each title opens a half-open section of
lines, and an entry is a heading line directly followed by a time line and a
project line, so a title between them breaks the match.  Both routes give the
same entries.

Windows here partition by (author, week_start); a partition is one author's
week, at most seven journals of token lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklog.functions.dates import day_name, journal_file_name, journal_title, week_start
from worklog.operators.journal_text import ZERO_HOURS_TEXT, parse_hours

DAYS_PER_WEEK = 7


def week_calendar(journals: DataFrame) -> DataFrame:
    """The seven days of every (author, week_start) holding a journal, with titles."""
    weeks = journals.select("author", week_start("journal_date").alias("week_start")).distinct()
    days = weeks.select(
        "author",
        "week_start",
        F.explode(F.sequence("week_start", F.date_add("week_start", DAYS_PER_WEEK - 1))).alias("day_date"),
    )
    return days.select(
        "author",
        "week_start",
        "day_date",
        day_name("day_date").alias("day"),
        journal_title("day_date").alias("title"),
        journal_file_name("day_date").alias("file_name"),
    )


def combined_week_log(journals: DataFrame, tokens: DataFrame) -> DataFrame:
    """Log lines per (author, week_start), numbered from 1.

    Columns: author, week_start, line_no, journal_date, is_title, line, plus
    kind, seq, key and value carried for reading entries back.
    """
    titles = week_calendar(journals).select(
        "author",
        "week_start",
        F.col("day_date").alias("journal_date"),
        F.lit(True).alias("is_title"),
        F.col("title").alias("line"),
        F.lit("title").alias("kind"),
        F.lit(0).alias("seq"),
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
    )
    body = tokens.select(
        "author",
        week_start("journal_date").alias("week_start"),
        "journal_date",
        F.lit(False).alias("is_title"),
        F.col("text").alias("line"),
        "kind",
        "seq",
        "key",
        "value",
    )
    log = titles.unionByName(body)
    w = Window.partitionBy("author", "week_start").orderBy("journal_date", F.desc("is_title"), "seq")
    return log.withColumn("line_no", F.row_number().over(w))


def week_log_sections(log: DataFrame) -> DataFrame:
    """One row per day title: the half-open line range [lo, hi) it covers."""
    titles = log.where(F.col("is_title"))
    w = Window.partitionBy("author", "week_start").orderBy("line_no")
    return titles.select(
        "author",
        "week_start",
        F.col("line").alias("title"),
        F.substring("line", -3, 3).alias("day"),
        F.col("line_no").alias("lo"),
        F.lead("line_no").over(w).alias("hi"),
    )


def week_log_entries(log: DataFrame) -> DataFrame:
    """Entries read from the log: heading, then a time line, then a project line."""
    w = Window.partitionBy("author", "week_start").orderBy("line_no")
    nxt = log.select(
        "author",
        "week_start",
        "journal_date",
        "seq",
        "kind",
        "key",
        F.lead("kind", 1).over(w).alias("_k1"),
        F.lead("value", 1).over(w).alias("_v1"),
        F.lead("kind", 2).over(w).alias("_k2"),
        F.lead("value", 2).over(w).alias("_v2"),
    )
    entries = nxt.where(
        (F.col("kind") == "heading")
        & (F.col("_k1") == "time")
        & (F.col("_k2") == "project")
        & (F.col("_v1") != ZERO_HOURS_TEXT)
    )
    return entries.select(
        "author",
        "week_start",
        "journal_date",
        "seq",
        F.col("key").alias("heading"),
        parse_hours("_v1").alias("hours"),
        F.col("_v2").alias("project"),
    )
