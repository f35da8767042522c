"""Journal hours next to the tracker and the rules.

Journal headings name a ticket as 'M' and seven digits.  These jobs link time
entries to tracker issues (by that number) and to classified ticket titles (by
the padded id).  Both link tables are pre-aggregated to one row per ticket
before the join, so a frequently logged or frequently titled ticket meets the
entries as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.text import epoch_to_timestamp, is_open_status
from worklog.operators import timesheet as ts
from worklog.operators import tracker as tr
from worklog.plans import classification as cls
from worklog.plans import timesheets as tsj
from worklog.session import use_utc
from worklog.sources.tables import Tracker

LABEL_LIST_SEPARATOR = " | "


def entries(spark: SparkSession, root: str) -> DataFrame:
    e = tsj.entries_of(tsj.journal_rows(spark, root))
    return e.withColumn("ticket", F.substring("heading", 2, 7)).withColumn(
        "ticket_id", F.col("ticket").cast("bigint")
    )


def issue_logged_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours per tracker issue with its stored status name, open flag and handler."""
    t = Tracker(spark, root)
    hours = tsj.ticket_hours(entries(spark, root))
    iss = tr.with_status(t.issues.select("id", "status", "handler_id"), t.statuses)
    users = t.users.select(F.col("id").alias("_hid"), F.col("username").alias("handler"))
    iss = iss.join(users, iss["handler_id"] == users["_hid"], "left")
    rows = hours.join(iss, hours["ticket_id"] == iss["id"], "inner")
    return rows.select(
        F.col("id").alias("issue_id"),
        "status_name",
        is_open_status("status_name").alias("open"),
        "handler",
        "hours",
        "authors",
        "last_date",
    )


def hours_after_close(spark: SparkSession, root: str) -> DataFrame:
    """Entries on closed issues dated after the issue's last update (UTC date)."""
    t = Tracker(spark, root)
    closed = tr.closed_issues(t.issues.select("id", "status", "last_updated"), t.statuses).select(
        F.col("id").alias("ticket_id"), F.to_date(epoch_to_timestamp("last_updated")).alias("closed_on")
    )
    rows = entries(spark, root).join(closed, "ticket_id", "inner")
    return rows.where(F.col("journal_date") > F.col("closed_on")).select(
        "author", "journal_date", "seq", "ticket_id", "hours", "closed_on"
    )


def logged_vs_rule_project(spark: SparkSession, root: str) -> DataFrame:
    """Each entry's logged project against the labels the rules give its ticket's titles."""
    labels = (
        cls.classification(spark, root)
        .groupBy(F.col("ticket_id").alias("ticket"))
        .agg(F.array_sort(F.collect_set("project")).alias("_labels"))
    )
    rows = entries(spark, root).join(labels, "ticket", "inner")
    consistent = F.exists("_labels", lambda l: F.array_contains(F.split(l, ", ", -1), F.col("project")))
    return rows.select(
        "author",
        "journal_date",
        "seq",
        "project",
        F.array_join("_labels", LABEL_LIST_SEPARATOR).alias("labels"),
        consistent.alias("consistent"),
    )


def issue_logged_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Journal hours per tracker issue, next to the issue's status and handler."""
    use_utc(spark)
    return issue_logged_hours(spark, root)


def hours_after_close_job(spark: SparkSession, root: str) -> DataFrame:
    """Time entries logged against closed issues after their last update."""
    use_utc(spark)
    return hours_after_close(spark, root)


def logged_vs_rule_project_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether each time entry's project is among the rule labels of its ticket's titles."""
    use_utc(spark)
    return logged_vs_rule_project(spark, root)


def author_day_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per journal author and day: journal hours and entries next to tracker notes written.

    Journal authors are tracker logins.  A row exists for each day on which the
    author logged time entries or wrote notes (distinct notes, UTC day); only
    authors with at least one usable journal are reported.  Notes are
    pre-aggregated per (writer, day) before meeting the users table.
    """
    t = Tracker(spark, root)
    daily = ts.daily_hours(tsj.entries_of(tsj.journal_rows(spark, root))).select(
        "author", F.col("journal_date").alias("day"), "hours", "entries"
    )
    notes = tr.distinct_notes(t.notes.select("id", "bug_id", "reporter_id", "date_submitted"))
    per_day = notes.groupBy("reporter_id", F.to_date(epoch_to_timestamp("date_submitted")).alias("day")).agg(
        F.count(F.lit(1)).alias("notes"), F.countDistinct("bug_id").alias("issues")
    )
    users = t.users.select(F.col("id").alias("reporter_id"), F.col("username").alias("author"))
    authors = tsj.journal_rows(spark, root).select("author").distinct()
    written = per_day.join(users, "reporter_id").join(authors, "author", "left_semi").drop("reporter_id")
    out = daily.join(written, ["author", "day"], "full")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "author",
        "day",
        F.coalesce("hours", F.lit(0).cast("decimal(18,4)")).alias("hours"),
        F.coalesce("entries", zero).alias("entries"),
        F.coalesce("notes", zero).alias("notes"),
        F.coalesce("issues", zero).alias("issues"),
    )


def author_day_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Journal hours and tracker notes per journal author and day."""
    use_utc(spark)
    return author_day_activity(spark, root)
