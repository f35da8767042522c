"""Tracker reports over all users and issues: notes, reminders, replies and load.

Every job reads the tracker tables under ``root`` with declared schemas.  Counts
de-duplicate notes on their id first (repeated rows are exact copies);
``max``/``min`` aggregations need no de-duplication.  Notes are pre-aggregated
per issue (or per issue, day and writer) before they meet the issue table, so a
standing ticket with a large share of the notes never forms a hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.functions.dates import week_start
from worklog.functions.text import (
    display_name,
    epoch_to_timestamp,
    note_preview,
    report_time,
    status_letter,
    clean_summary,
)
from worklog.operators import tracker as tr
from worklog.operators.ranking import group_row_number
from worklog.session import use_utc
from worklog.sources.tables import Tracker

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


# --- notes --------------------------------------------------------------------------


def latest_note_per_issue(t: Tracker) -> DataFrame:
    """The newest note of every issue that has notes, with author and full text."""
    newest = tr.latest_note(t.notes, ["bug_id"])
    rows = tr.with_author(newest, t.users)
    rows = tr.with_note_text(rows, t.texts)
    return rows.select(
        "bug_id",
        "note_id",
        "reporter_id",
        "note_type",
        epoch_to_timestamp("date_submitted").alias("submitted_at"),
        F.coalesce("_realname", "_login").alias("author"),
        "note",
    )


def issue_note_history(t: Tracker) -> DataFrame:
    """Every distinct note, numbered newest first within its issue, with a preview."""
    notes = tr.distinct_notes(t.notes)
    week = F.floor(F.col("date_submitted") / F.lit(SECONDS_PER_WEEK))
    numbered = group_row_number(
        notes, ["bug_id"], [F.desc("date_submitted"), F.desc("id")], slice_key=week, name="seq"
    )
    rows = tr.with_author(numbered, t.users)
    rows = tr.with_note_text(rows, t.texts, prefilter=False)
    return rows.select(
        "bug_id",
        "seq",
        F.col("id").alias("note_id"),
        "note_type",
        display_name("_realname", "_login").alias("author"),
        note_preview("note").alias("preview"),
        report_time("date_submitted").alias("submitted"),
    )


# --- reminders ----------------------------------------------------------------------


def reminder_recipients(t: Tracker) -> DataFrame:
    """One row per reminder and addressed existing user."""
    return tr.reminder_recipients(t.notes, t.users).select(
        "note_id", "user_id", "username", "bug_id", epoch_to_timestamp("date_submitted").alias("reminded_at")
    )


def reminder_replies(t: Tracker) -> DataFrame:
    """Each (reminder, recipient) with the recipient's latest note and reply on the issue."""
    rcpt = tr.reminder_recipients(t.notes, t.users)
    rows = tr.attach_replies(rcpt, t.notes)
    return rows.select(
        "note_id",
        "user_id",
        "username",
        "bug_id",
        epoch_to_timestamp("date_submitted").alias("reminded_at"),
        epoch_to_timestamp("last_note_epoch").alias("last_note_at"),
        epoch_to_timestamp("reply_epoch").alias("reply_at"),
        F.col("reply_epoch").isNotNull().alias("replied"),
        F.col("date_submitted").alias("reminded_epoch"),
        "reply_epoch",
    )


def unanswered_reminders(t: Tracker) -> DataFrame:
    """Per user: unanswered reminders on open issues, their issues and the oldest one."""
    replies = reminder_replies(t).where(~F.col("replied"))
    open_ids = tr.open_issues(t.issues.select("id", "status"), t.statuses).select(F.col("id").alias("bug_id"))
    rows = replies.join(open_ids, "bug_id", "left_semi")
    return rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("unanswered"),
        F.countDistinct("bug_id").alias("issues"),
        F.min("reminded_at").alias("oldest_at"),
    )


def reminder_load_monthly(t: Tracker) -> DataFrame:
    """Per user and UTC month: reminders received, answered, and the answer rate."""
    rows = reminder_replies(t).withColumn("month", F.trunc(F.to_date("reminded_at"), "month"))
    agg = rows.groupBy("username", "month").agg(
        F.count(F.lit(1)).alias("received"),
        F.count("reply_at").alias("answered"),
    )
    return agg.withColumn("answer_rate", F.col("answered").cast("double") / F.col("received").cast("double"))


def reply_latency_quantiles(t: Tracker, accuracy: int = 10_000) -> DataFrame:
    """Per user: number of replies and approximate median and 90th percentile latency.

    ``percentile_approx`` keeps a bounded sketch per user (rank error about
    1/accuracy) instead of sorting each user's latencies.
    """
    rows = reminder_replies(t).where(F.col("replied"))
    rows = rows.withColumn("latency", F.col("reply_epoch") - F.col("reminded_epoch"))
    q = F.percentile_approx("latency", [0.5, 0.9], accuracy)
    agg = rows.groupBy("username").agg(F.count(F.lit(1)).alias("replied"), q.alias("_q"))
    return agg.select(
        "username",
        "replied",
        F.col("_q")[0].cast("bigint").alias("p50_seconds"),
        F.col("_q")[1].cast("bigint").alias("p90_seconds"),
    )


# --- issues -------------------------------------------------------------------------


def open_issue_labels(t: Tracker) -> DataFrame:
    """Every open issue with display fields, project and handler names."""
    iss = tr.open_issues(t.issues, t.statuses)
    iss = tr.with_project(iss, t.projects)
    users = t.users.select(F.col("id").alias("_hid"), F.col("username").alias("handler"))
    iss = iss.join(users, iss["handler_id"] == users["_hid"], "left")
    return iss.select(
        "id",
        F.col("id").cast("string").alias("issue_id"),
        status_letter("status_name", "status").alias("issue_status"),
        clean_summary("summary").alias("issue_summary"),
        "project",
        "handler",
        epoch_to_timestamp("last_updated").alias("updated_at"),
    )


def open_issues_per_handler(t: Tracker) -> DataFrame:
    """Per handler: open issues held, oldest and newest update, distinct projects."""
    iss = tr.open_issues(t.issues.select("id", "handler_id", "project_id", "status", "last_updated"), t.statuses)
    iss = tr.issues_by_assignee(iss, t.users)
    return iss.groupBy("username").agg(
        F.count(F.lit(1)).alias("open_issues"),
        epoch_to_timestamp(F.min("last_updated")).alias("oldest_update"),
        epoch_to_timestamp(F.max("last_updated")).alias("newest_update"),
        F.countDistinct("project_id").alias("projects"),
    )


def stale_assigned_issues(t: Tracker, cutoff: dt.datetime | None = None, idle_days: int = 30) -> DataFrame:
    """Open issues with a known handler and no update or note in the ``idle_days`` before ``cutoff``."""
    cutoff = cutoff or dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    cut = int(cutoff.replace(tzinfo=cutoff.tzinfo or dt.timezone.utc).timestamp())
    iss = tr.open_issues(t.issues.select("id", "handler_id", "status", "last_updated"), t.statuses)
    iss = tr.issues_by_assignee(iss, t.users)
    last_note = t.notes.groupBy("bug_id").agg(F.max("date_submitted").alias("_last_note"))
    rows = iss.join(last_note, iss["id"] == last_note["bug_id"], "left")
    rows = rows.withColumn("_activity", F.greatest("last_updated", "_last_note"))
    rows = rows.where(F.col("_activity") < F.lit(cut - idle_days * SECONDS_PER_DAY))
    return rows.select(
        "id",
        F.col("username").alias("handler"),
        epoch_to_timestamp("_activity").alias("last_activity"),
        F.floor((F.lit(cut) - F.col("_activity")) / F.lit(SECONDS_PER_DAY)).cast("int").alias("idle_days"),
    )


def _notes_with_project(t: Tracker, bucket: F.Column, bucket_name: str) -> DataFrame:
    """Distinct notes pre-aggregated per (issue, time bucket, writer), then given a project.

    Notes of a missing issue or an unknown project get project NULL.
    """
    notes = tr.distinct_notes(t.notes.select("id", "bug_id", "reporter_id", "note_type", "date_submitted"))
    pre = notes.groupBy("bug_id", bucket.alias(bucket_name), "reporter_id").agg(
        F.count(F.lit(1)).alias("_notes"),
        F.count(F.when(F.col("note_type") == tr.REMINDER_TYPE, 1)).alias("_reminders"),
    )
    iss = tr.with_project(t.issues.select(F.col("id").alias("_iid"), "project_id"), t.projects)
    return pre.join(iss, pre["bug_id"] == iss["_iid"], "left").drop("_iid", "project_id")


def note_activity_daily(t: Tracker) -> DataFrame:
    """Per project and UTC day: notes, reminders, issues touched and distinct writers."""
    day = F.to_date(epoch_to_timestamp("date_submitted"))
    pre = _notes_with_project(t, day, "day")
    return pre.groupBy("project", "day").agg(
        F.sum("_notes").alias("notes"),
        F.sum("_reminders").alias("reminders"),
        F.countDistinct("bug_id").alias("issues"),
        F.countDistinct("reporter_id").alias("writers"),
    )


def monthly_writers_approx(t: Tracker, rsd: float = 0.01) -> DataFrame:
    """Per project and UTC month: exact note count and a HyperLogLog++ writer estimate."""
    month = F.trunc(F.to_date(epoch_to_timestamp("date_submitted")), "month")
    pre = _notes_with_project(t, month, "month")
    return pre.groupBy("project", "month").agg(
        F.sum("_notes").alias("notes"),
        F.approx_count_distinct("reporter_id", rsd).alias("writers_approx"),
    )


def top_noted_issues(t: Tracker, k: int = 5) -> DataFrame:
    """Per project, the ``k`` existing issues with the most distinct notes."""
    notes = tr.distinct_notes(t.notes.select("id", "bug_id", "date_submitted"))
    per_issue = notes.groupBy("bug_id").agg(
        F.count(F.lit(1)).alias("notes"), F.max("date_submitted").alias("_last")
    )
    iss = tr.with_project(t.issues.select("id", "project_id"), t.projects)
    rows = per_issue.join(iss, per_issue["bug_id"] == iss["id"], "inner")
    w = Window.partitionBy("project").orderBy(F.desc("notes"), F.asc("bug_id"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "project",
        "rank",
        F.col("bug_id").alias("issue_id"),
        "notes",
        epoch_to_timestamp("_last").alias("last_note_at"),
    )


# --- jobs ---------------------------------------------------------------------------


def _job(fn):
    def run(spark: SparkSession, root: str) -> DataFrame:
        use_utc(spark)
        return fn(Tracker(spark, root))

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


latest_note_per_issue_job = _job(latest_note_per_issue)
issue_note_history_job = _job(issue_note_history)
reminder_recipients_job = _job(reminder_recipients)


def reminder_replies_job(spark: SparkSession, root: str) -> DataFrame:
    """Each (reminder, recipient) with the recipient's latest note and reply."""
    use_utc(spark)
    return reminder_replies(Tracker(spark, root)).select(
        "note_id", "user_id", "bug_id", "reminded_at", "last_note_at", "reply_at", "replied"
    )


unanswered_reminders_job = _job(unanswered_reminders)
reminder_load_monthly_job = _job(reminder_load_monthly)
reply_latency_quantiles_job = _job(reply_latency_quantiles)
open_issue_labels_job = _job(open_issue_labels)
open_issues_per_handler_job = _job(open_issues_per_handler)
stale_assigned_issues_job = _job(stale_assigned_issues)
note_activity_daily_job = _job(note_activity_daily)
monthly_writers_approx_job = _job(monthly_writers_approx)
top_noted_issues_job = _job(top_noted_issues)


ESCALATION_DAYS = 14


def reminder_escalations(
    t: Tracker, as_of: dt.datetime | None = None, min_days: int = ESCALATION_DAYS
) -> DataFrame:
    """Per user and open issue: their latest reminder, if unanswered for more than ``min_days``.

    A reminder is answered when the user wrote any note on the issue strictly
    after it.  ``waiting_days`` are whole days from the reminder to ``as_of``
    (default 2024-07-01 00:00 UTC); ``reminders`` counts the distinct reminders
    addressed to the user on that issue; ``reminded_by`` is the login of the
    latest reminder's writer.
    """
    as_of = as_of or dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    cut = int(as_of.replace(tzinfo=as_of.tzinfo or dt.timezone.utc).timestamp())
    rcpt = tr.reminder_recipients(t.notes, t.users)
    per_pair = rcpt.groupBy("user_id", "username", "bug_id").agg(
        F.max(F.struct("date_submitted", "note_id", "reporter_id")).alias("_m"),
        F.countDistinct("note_id").alias("reminders"),
    ).select("user_id", "username", "bug_id", "_m.*", "reminders")
    open_ids = tr.open_issues(t.issues.select("id", "status"), t.statuses).select(F.col("id").alias("bug_id"))
    pending = tr.attach_replies(per_pair.join(open_ids, "bug_id", "left_semi"), t.notes)
    waiting = F.floor((F.lit(cut) - F.col("date_submitted")) / F.lit(SECONDS_PER_DAY))
    late = pending.where(F.col("reply_epoch").isNull()).withColumn("waiting_days", waiting.cast("int"))
    late = late.where(F.lit(cut) - F.col("date_submitted") > min_days * SECONDS_PER_DAY)
    writers = t.users.select(F.col("id").alias("reporter_id"), F.col("username").alias("reminded_by"))
    return late.join(writers, "reporter_id", "left").select(
        "username",
        "bug_id",
        "reminded_by",
        epoch_to_timestamp("date_submitted").alias("reminded_at"),
        "waiting_days",
        "reminders",
    )


reminder_escalations_job = _job(reminder_escalations)


def handler_week_activity(t: Tracker) -> DataFrame:
    """Per user and Sunday-to-Saturday week (UTC): notes written, issues noted,
    own issues noted (issues the user handles), and reminders received.

    Notes are de-duplicated, then pre-aggregated per (writer, week, issue)
    before meeting the issue table, so a busy issue is one row per writer and
    week.  One row per (user, week) with a note written or a reminder received.
    """
    def week_of(epoch: str) -> Column:
        return week_start(F.to_date(epoch_to_timestamp(epoch)))

    notes = tr.distinct_notes(t.notes.select("id", "bug_id", "reporter_id", "date_submitted"))
    per_issue = notes.groupBy(
        F.col("reporter_id").alias("user_id"), week_of("date_submitted").alias("week_start"), "bug_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    handlers = t.issues.select(F.col("id").alias("bug_id"), "handler_id")
    written = (
        per_issue.join(handlers, "bug_id", "left")
        .groupBy("user_id", "week_start")
        .agg(
            F.sum("_n").alias("notes_written"),
            F.count(F.lit(1)).alias("issues_noted"),
            F.count(F.when(F.col("handler_id") == F.col("user_id"), 1)).alias("own_issues_noted"),
        )
    )
    received = (
        tr.reminder_recipients(t.notes, t.users)
        .groupBy("user_id", week_of("date_submitted").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("reminders_received"))
    )
    users = t.users.select(F.col("id").alias("user_id"), "username")
    rows = written.join(received, ["user_id", "week_start"], "full").join(users, "user_id", "inner")
    zero = F.lit(0).cast("bigint")
    return rows.select(
        "username",
        "week_start",
        F.coalesce("notes_written", zero).alias("notes_written"),
        F.coalesce("issues_noted", zero).alias("issues_noted"),
        F.coalesce("own_issues_noted", zero).alias("own_issues_noted"),
        F.coalesce("reminders_received", zero).alias("reminders_received"),
    )


handler_week_activity_job = _job(handler_week_activity)
