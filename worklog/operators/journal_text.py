"""Journal text as arrays: lines, timesheet tokens and time entries.

A journal is one row, and everything up to its time entries is computed inside
that row with higher-order array functions: no shuffle, no window, no Python.
Only the (much smaller) token and entry rows are exploded and de-duplicated.

Token grammar (case-sensitive, no indent, after CR removal):

* heading  ``#``... ``# M<7 digits> - ...``; the leading ``#``s and one space are dropped
* time     ``TSTime:`` and at least one more character
* project  ``TSProject:`` and at least one more character

key is the text before the first ``:``, value the text between the first and
second ``:`` (``''`` if none), both trimmed of spaces.  An entry is a heading
token directly followed by a time token and then a project token, unless the
time value is exactly ``0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADING_PATTERN = r"^#+ M[0-9]{7} - "
TIME_PATTERN = r"(?s)^TSTime:."
PROJECT_PATTERN = r"(?s)^TSProject:."
# The longest leading decimal number of an hours value.
HOURS_PREFIX_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
# An hours value that is wholly a decimal number.
HOURS_WHOLE_PATTERN = HOURS_PREFIX_PATTERN + "$"
HOURS_TYPE = "decimal(18,4)"
ZERO_HOURS_TEXT = "0"


def line_array(body: str | Column = "body") -> Column:
    """Lines of the body: every CR removed, split at each LF (a final LF gives a final '')."""
    b = F.col(body) if isinstance(body, str) else body
    return F.split(F.replace(b, F.lit("\r"), F.lit("")), "\n", -1)


def numbered_lines(body: str | Column = "body") -> Column:
    """array<struct<line_no:int, line:string>> with line_no from 1."""
    return F.transform(line_array(body), lambda l, i: F.struct((i + 1).alias("line_no"), l.alias("line")))


def is_token(line: Column) -> Column:
    return line.rlike(HEADING_PATTERN) | line.rlike(TIME_PATTERN) | line.rlike(PROJECT_PATTERN)


def token(x: Column, j: Column) -> Column:
    """A token's parts, from a line's struct (line_no, line) and its place among the tokens, from 0."""
    line = x["line"]
    is_heading = line.rlike(HEADING_PATTERN)
    text = F.when(is_heading, F.regexp_replace(line, r"^#+ ", "")).otherwise(line)
    kind = F.when(is_heading, F.lit("heading")).when(line.startswith("TSTime:"), F.lit("time")).otherwise(
        F.lit("project")
    )
    return F.struct(
        (j + 1).alias("seq"),
        x["line_no"].alias("line_no"),
        kind.alias("kind"),
        text.alias("text"),
        F.trim(F.split_part(text, F.lit(":"), F.lit(1))).alias("key"),
        F.trim(F.split_part(text, F.lit(":"), F.lit(2))).alias("value"),
    )


def token_array(body: str | Column = "body") -> Column:
    """array<struct<seq, line_no, kind, text, key, value>> of a journal's tokens, in line order."""
    kept = F.filter(numbered_lines(body), lambda x: is_token(x["line"]))
    return F.transform(kept, token)


def entry_array(tokens: Column) -> Column:
    """array<struct<seq, heading, hours_text, project>>: heading, then time, then project."""

    def triple(t: Column, j: Column) -> Column:
        return F.struct(t.alias("h"), F.get(tokens, j + 1).alias("t"), F.get(tokens, j + 2).alias("p"))

    def is_entry(e: Column) -> Column:
        return (
            (e["h"]["kind"] == "heading")
            & (e["t"]["kind"] == "time")
            & (e["p"]["kind"] == "project")
            & (e["t"]["value"] != ZERO_HOURS_TEXT)
        )

    entries = F.filter(F.transform(tokens, triple), is_entry)
    return F.transform(
        entries,
        lambda e: F.struct(
            e["h"]["seq"].alias("seq"),
            e["h"]["key"].alias("heading"),
            e["t"]["value"].alias("hours_text"),
            e["p"]["value"].alias("project"),
        ),
    )


def parse_hours(hours_text: str | Column = "hours_text") -> Column:
    """Hours as decimal(18,4): the longest leading decimal number, else 0."""
    c = F.col(hours_text) if isinstance(hours_text, str) else hours_text
    number = F.regexp_extract(c, HOURS_PREFIX_PATTERN, 0)
    return F.coalesce(number.try_cast(HOURS_TYPE), F.lit(0).cast(HOURS_TYPE))


def project_day_array(entries: Column) -> Column:
    """Per journal: array<struct<project, hours, headings, entries>> in first-seen order.

    A journal holds all entries of its (author, day), so per-project day totals
    are complete inside the row: hours summed exactly, headings joined with
    ', ' in line order.
    """
    zero = F.lit(0).cast("decimal(38,4)")

    def per_project(p: Column) -> Column:
        mine = F.filter(entries, lambda e: e["project"] == p)
        hours = F.aggregate(mine, zero, lambda acc, e: (acc + parse_hours(e["hours_text"])).cast("decimal(38,4)"))
        return F.struct(
            p.alias("project"),
            hours.cast(HOURS_TYPE).alias("hours"),
            F.array_join(F.transform(mine, lambda e: e["heading"]), ", ").alias("headings"),
            F.size(mine).alias("entries"),
        )

    return F.transform(F.array_distinct(F.transform(entries, lambda e: e["project"])), per_project)


def project_days(journals: DataFrame) -> DataFrame:
    """One row per (author, journal_date, project) with hours, headings and entry count.

    Computed inside each journal row, so no entry-level shuffle is needed.
    Repeated journal rows still give repeated output rows.
    """
    tokens = journals.select("author", "journal_date", token_array("body").alias("_tokens"))
    entries = tokens.select("author", "journal_date", entry_array(F.col("_tokens")).alias("_entries"))
    return entries.select("author", "journal_date", F.inline(project_day_array(F.col("_entries"))))


def journal_lines(journals: DataFrame) -> DataFrame:
    """One row per (author, journal_date, line_no) with the line text."""
    return journals.select("author", "journal_date", F.inline(numbered_lines("body")))


def journal_tokens(journals: DataFrame) -> DataFrame:
    """One row per token: seq, line_no, kind, text, key, value."""
    return journals.select("author", "journal_date", F.inline(token_array("body")))


def time_entries(journals: DataFrame) -> DataFrame:
    """One row per time entry: seq, heading, hours_text, hours, project.

    The token array is projected first, so the entry lambdas look up its
    elements instead of re-deriving it for every element.
    """
    tokens = journals.select("author", "journal_date", token_array("body").alias("_tokens"))
    rows = tokens.select("author", "journal_date", F.inline(entry_array(F.col("_tokens"))))
    return rows.withColumn("hours", parse_hours("hours_text"))
