"""Timesheets from a plain log: many days in one text, told apart by day titles alone.

A log arrives as numbered lines (author, line_no, line).  Lines that matter are the
timesheet tokens of ``journal_text`` and lines that begin like a day title.  A line
belongs to the nearest day title above it, and an entry is a heading directly followed,
among these lines, by a time and a project.

One author's log may hold most of all lines.  Windows therefore run over slices of a
log; what a slice needs from its neighbours (the title before it and the two lines
after it) comes from one narrow row per slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklog.operators import journal_text as jt

DATED_LINE_PATTERN = r"^[0-9]{8} - [A-Za-z]{3}"
DAY_TITLE_PATTERN = r"^[0-9]{8} - [A-Za-z][a-z]{2}\z"
SLICE_LINES = 10_000


def log_tokens(lines: DataFrame) -> DataFrame:
    """The lines that matter: line_no, part (kind, key and value) and title, which only day titles have."""
    dated = F.col("line").rlike(DATED_LINE_PATTERN)
    token = jt.token(F.struct("line_no", "line"), F.lit(0))
    kept = lines.where(dated | jt.is_token(F.col("line"))).select("author", "line_no", dated.alias("dated"), token.alias("t"))
    kind = F.when(F.col("dated"), F.lit("dated")).otherwise(F.col("t.kind"))
    return kept.select(
        "author",
        "line_no",
        F.struct(kind.alias("kind"), F.col("t.key").alias("key"), F.col("t.value").alias("value")).alias("part"),
        F.when(F.col("dated") & F.col("t.key").rlike(DAY_TITLE_PATTERN), F.col("t.key")).alias("title"),
    )


def assign_sections(tokens: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """``tokens`` with the nearest title at or above each line, and the (up to two) lines after it in ``next``."""
    in_slice = Window.partitionBy("author", "slice").orderBy("line_no")
    rows = tokens.withColumn("slice", F.floor(F.col("line_no") / slice_lines)).select(
        "author",
        "slice",
        "line_no",
        "part",
        F.last("title", ignorenulls=True).over(in_slice).alias("title"),
        F.lead("part", 1).over(in_slice).alias("second"),
        F.lead("part", 2).over(in_slice).alias("third"),
    )
    slices = rows.groupBy("author", "slice").agg(
        F.max(F.struct("line_no", "title"))["title"].alias("last_title"),
        F.min(F.struct("line_no", "part", "second")).alias("head"),
    )
    by_slice = Window.partitionBy("author").orderBy("slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    around = slices.select(
        "author",
        "slice",
        F.last("last_title", ignorenulls=True).over(before).alias("title_before"),
        F.lead("head.part", 1).over(by_slice).alias("after1"),
        F.lead("head.second", 1).over(by_slice).alias("after2"),
        F.lead("head.part", 2).over(by_slice).alias("after3"),
    )
    following = F.array_compact(F.array("second", "third", "after1", "after2", "after3"))
    return rows.join(around, ["author", "slice"]).select(
        "author",
        "line_no",
        "part",
        F.coalesce("title", "title_before").alias("title"),
        F.slice(following, 1, 2).alias("next"),
    )


def log_entries(lines: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Time entries of plain logs: author, line_no, title, heading, hours and project.

    Lines before the first day title are ignored, and so are entries whose time is ``0``.
    """
    time, project = F.get("next", F.lit(0)), F.get("next", F.lit(1))
    entries = assign_sections(log_tokens(lines), slice_lines).where(
        F.col("title").isNotNull()
        & (F.col("part.kind") == "heading")
        & (time["kind"] == "time")
        & (project["kind"] == "project")
        & (time["value"] != jt.ZERO_HOURS_TEXT)
    )
    return entries.select(
        "author",
        "line_no",
        "title",
        F.col("part.key").alias("heading"),
        jt.parse_hours(time["value"]).alias("hours"),
        project["value"].alias("project"),
    )


def log_timesheet(lines: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Hours and headings (in line order) per author, day title and project; equal titles are one day."""
    in_order = F.array_sort(F.collect_list(F.struct("line_no", "heading")))
    return log_entries(lines, slice_lines).groupBy("author", "title", "project").agg(
        F.sum("hours").cast(jt.HOURS_TYPE).alias("hours"),
        F.array_join(in_order["heading"], ", ").alias("headings"),
    )
