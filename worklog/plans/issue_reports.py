"""Reports on how issues move: time open, waits by status, weekly backlog, and tickets without a journal heading."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.functions.text import epoch_to_timestamp, is_open_status
from worklog.operators import classify as cl
from worklog.operators import journal_text as jt
from worklog.operators import tracker as tr
from worklog.plans import classification as cls
from worklog.plans import timesheets as tsj
from worklog.session import use_utc
from worklog.sources.tables import Tracker, read_table

REPORT_TIME = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
WEEK_SECONDS = 7 * 86_400
# The first Sunday of the epoch, as a date and in seconds.
FIRST_SUNDAY = dt.date(1970, 1, 4)
FIRST_SUNDAY_SECONDS = 3 * 86_400


def issue_states(history: DataFrame, statuses: DataFrame) -> DataFrame:
    """The history's rows, one per id, with ``open`` and the time the next state begins (NULL for the last).

    The windows run per issue: people make an issue's changes, so they are few next to
    its notes.
    """
    in_order = Window.partitionBy("bug_id").orderBy("changed_at", "id")
    rows = tr.with_status(history.dropDuplicates(["id"]), statuses)
    return rows.select(
        "id",
        "bug_id",
        "handler_id",
        "changed_at",
        is_open_status("status_name").alias("open"),
        F.lag(is_open_status("status_name")).over(in_order).alias("was_open"),
        F.lead("changed_at").over(in_order).alias("next_at"),
    )


def issue_turnaround(history: DataFrame, statuses: DataFrame, until: dt.datetime = REPORT_TIME) -> DataFrame:
    """Per issue: first change, closing time if closed now, reopenings, handlers and seconds open before ``until``."""
    end = F.lit(int(until.timestamp()))
    opened = F.col("open")
    seconds = F.least(F.coalesce("next_at", end), end) - F.least("changed_at", end)
    closing = ~opened & F.coalesce("was_open", F.lit(True))
    per_issue = issue_states(history, statuses).groupBy("bug_id").agg(
        F.min("changed_at").alias("first_at"),
        F.max(F.when(closing, F.col("changed_at"))).alias("closed_at"),
        F.max(F.col("next_at").isNull() & opened).alias("open_now"),
        F.count(F.when(opened & ~F.col("was_open"), 1)).alias("reopens"),
        F.countDistinct("handler_id").alias("handlers"),
        F.sum(F.when(opened, seconds).otherwise(0)).alias("open_seconds"),
    )
    return per_issue.select(
        F.col("bug_id").alias("issue_id"),
        epoch_to_timestamp("first_at").alias("first_at"),
        F.when(~F.col("open_now"), epoch_to_timestamp("closed_at")).alias("closed_at"),
        "reopens",
        "handlers",
        "open_seconds",
    )


def handler_week_backlog(history: DataFrame, statuses: DataFrame, users: DataFrame) -> DataFrame:
    """Open issues each user holds at the start of each week (Sunday, UTC).

    A state counts from the first Sunday in it to the last.  Only these two ends are
    summed up, as +1 and -1 per user and week; a running sum fills the weeks between.
    """
    latest = history.agg(F.max("changed_at")).first()[0] or 0
    after_last = (latest - FIRST_SUNDAY_SECONDS) // WEEK_SECONDS + 1
    sunday = lambda c: F.ceil((F.col(c) - FIRST_SUNDAY_SECONDS) / WEEK_SECONDS)
    held = issue_states(history, statuses).where("open AND handler_id IS NOT NULL")
    held = held.select(
        F.col("handler_id").alias("user_id"),
        sunday("changed_at").alias("first"),
        F.coalesce(sunday("next_at"), F.lit(after_last)).alias("end"),
    ).where("first < end")
    ends = held.selectExpr("user_id", "stack(2, first, 1, end, -1) AS (week, n)")
    changes = ends.groupBy("user_id", "week").agg(F.sum("n").alias("n"))
    by_week = Window.partitionBy("user_id").orderBy("week")
    levels = changes.select(
        "user_id", "week", F.sum("n").over(by_week).alias("open_issues"), F.lead("week").over(by_week).alias("until")
    ).where("open_issues > 0")
    weeks = levels.select("user_id", "open_issues", F.explode(F.sequence("week", F.col("until") - 1)).alias("week"))
    named = weeks.join(users.select(F.col("id").alias("user_id"), "username"), "user_id")
    return named.select(
        "user_id",
        "username",
        F.date_add(F.lit(FIRST_SUNDAY), (F.col("week") * 7).cast("int")).alias("week_start"),
        "open_issues",
    )


def journal_missing_tickets(journals: DataFrame, t: Tracker, titles: DataFrame, rules: DataFrame) -> DataFrame:
    """Open issues of journal authors that none of their journals has a heading for, with the header to add.

    The header comes from the issue's newest title; without a title it is NULL.
    """
    authors = journals.select("author").distinct()
    users = t.users.select(F.col("id").alias("handler_id"), F.col("username").alias("author"))
    handled = tr.open_issues(t.issues, t.statuses).join(users.join(authors, "author"), "handler_id")
    headings = jt.journal_tokens(journals).where("kind = 'heading'")
    noted = headings.select("author", F.substring("key", 2, 7).cast("bigint").alias("issue_id")).distinct()
    missing = handled.select("author", F.col("id").alias("issue_id")).join(noted, ["author", "issue_id"], "left_anti")

    ticket = F.expr("try_cast(ticket_id AS bigint)").alias("issue_id")
    numbered = cl.parse_ticket_titles(titles).select("title_id", ticket).join(titles.select("title_id", "captured_at"), "title_id")
    newest = numbered.join(missing.select("issue_id"), "issue_id", "left_semi").groupBy("issue_id")
    newest = newest.agg(F.max(F.struct("captured_at", "title_id"))["title_id"].alias("title_id"))
    headers = cl.render_headers(cl.classify(titles.join(newest, "title_id", "left_semi"), rules), id_prefix="M")
    return missing.join(newest.join(headers, "title_id"), "issue_id", "left").select("author", "issue_id", "title_id", "header")


# --- jobs ---------------------------------------------------------------------------


def project_status_waits(history: DataFrame, issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Per tracker project and status: stays that ended, stays still running, and how long the ended ones took.

    A stay is an unbroken run of an issue's changes with one status.  The median is
    approximate, to a ten-thousandth of the stays.
    """
    in_order = Window.partitionBy("bug_id").orderBy("changed_at", "id")
    changes = history.dropDuplicates(["id"]).withColumn("before", F.lag("status").over(in_order))
    stays = changes.where(F.col("before").isNull() | (F.col("before") != F.col("status")))
    seconds = F.lead("changed_at").over(in_order) - F.col("changed_at")
    stays = stays.select(F.col("bug_id").alias("id"), "status", seconds.alias("seconds"))
    waits = stays.join(issues.select("id", "project_id"), "id").groupBy("project_id", "status").agg(
        F.count("seconds").alias("finished"),
        F.count(F.when(F.col("seconds").isNull(), 1)).alias("running"),
        F.percentile_approx("seconds", 0.5).cast("double").alias("median_seconds"),
    )
    names = projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return waits.join(names, "project_id", "left").select(
        "project_id", "status", "project_name", "finished", "running", "median_seconds"
    )


def issue_turnaround_job(spark: SparkSession, root: str) -> DataFrame:
    """How long each issue was open until 2024-07-01, when it was closed, reopenings and handlers."""
    use_utc(spark)
    return issue_turnaround(read_table(spark, root, "issue_history"), Tracker(spark, root).statuses)


def handler_week_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Open issues per handler at the start of each week."""
    use_utc(spark)
    t = Tracker(spark, root)
    return handler_week_backlog(read_table(spark, root, "issue_history"), t.statuses, t.users)


def journal_missing_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    """Open issues that their handler's journals do not mention, with the header block to add."""
    use_utc(spark)
    journals = tsj.journal_rows(spark, root)
    return journal_missing_tickets(journals, Tracker(spark, root), cls.titles(spark, root), cls.active(spark, root))


def project_status_waits_job(spark: SparkSession, root: str) -> DataFrame:
    """Where issues wait, by project and status."""
    use_utc(spark)
    t = Tracker(spark, root)
    return project_status_waits(read_table(spark, root, "issue_history"), t.issues, t.projects)
