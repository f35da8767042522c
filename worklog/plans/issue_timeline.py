"""Everything that happened on each issue in one ordered list: notes, status changes and logged hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.functions.text import epoch_to_timestamp, note_preview
from worklog.operators import tracker as tr
from worklog.operators.journal_text import HOURS_TYPE
from worklog.operators.ranking import group_row_number
from worklog.plans import timesheets as tsj
from worklog.session import use_utc
from worklog.sources.tables import Tracker, read_table

WEEK_SECONDS = 7 * 86_400


def status_changes(history: DataFrame, statuses: DataFrame) -> DataFrame:
    """The rows of each issue's history that set another status than the row before, and its first row.

    ``detail`` is the status name, or the code as text where the name is unknown.
    """
    in_order = Window.partitionBy("bug_id").orderBy("changed_at", "id")
    rows = history.dropDuplicates(["id"]).select(
        "*",
        F.row_number().over(in_order).alias("change"),
        F.lag("status").over(in_order).alias("before"),
    )
    changed = rows.where((F.col("change") == 1) | ~F.col("status").eqNullSafe(F.col("before")))
    named = tr.with_status(changed, statuses.dropDuplicates(["status_id"]))
    return named.withColumn("detail", F.coalesce("status_name", F.col("status").cast("string")))


def issue_timeline(t: Tracker, history: DataFrame, entries: DataFrame) -> DataFrame:
    """Events per issue, numbered from 1 by time, kind, person and id.

    Rows are numbered while they are narrow, in slices of a week, so that an issue with
    a large share of all notes is not one task; note texts join the numbered rows.
    """
    notes = tr.distinct_notes(t.notes).select(
        F.col("bug_id").alias("issue_id"),
        F.col("date_submitted").alias("epoch"),
        F.lit("note").alias("kind"),
        F.col("reporter_id").alias("user_id"),
        F.col("id").alias("event_id"),
        "bugnote_text_id",
    )
    changes = status_changes(history, t.statuses).select(
        F.col("bug_id").alias("issue_id"),
        F.col("changed_at").alias("epoch"),
        F.lit("status").alias("kind"),
        "user_id",
        F.col("id").alias("event_id"),
        "detail",
    )
    users = t.users.dropDuplicates(["id"]).select(F.col("id").alias("user_id"), F.col("username").alias("who"))
    tracked = notes.unionByName(changes, allowMissingColumns=True).join(users, "user_id", "left").drop("user_id")
    logged = entries.select(
        F.substring("heading", 2, 7).cast("bigint").alias("issue_id"),
        F.unix_seconds(F.col("journal_date").cast("timestamp")).alias("epoch"),
        F.lit("hours").alias("kind"),
        F.col("author").alias("who"),
        F.col("seq").cast("bigint").alias("event_id"),
        F.col("project").alias("detail"),
        F.col("hours").cast(HOURS_TYPE).alias("hours"),
    )
    events = tracked.unionByName(logged, allowMissingColumns=True)
    events = events.join(t.issues.select(F.col("id").alias("issue_id")), "issue_id", "left_semi")
    order = [F.asc(c) for c in ("epoch", "kind", "who", "event_id")]
    # Events without a time sort first, in a slice of their own.
    week = F.coalesce(F.floor(F.col("epoch") / WEEK_SECONDS), F.lit(-(2**40)))
    numbered = group_row_number(events, ["issue_id"], order, week, slice_descending=False, name="position")
    rows = tr.with_note_text(numbered, t.texts.dropDuplicates(["id"]), prefilter=False)
    return rows.select(
        "issue_id",
        F.col("position").cast("bigint").alias("position"),
        epoch_to_timestamp("epoch").alias("at"),
        "kind",
        "who",
        F.coalesce("detail", note_preview("note")).alias("detail"),
        "hours",
    )


def issue_timeline_job(spark: SparkSession, root: str) -> DataFrame:
    """Notes, status changes and journal hours of every issue, oldest first."""
    use_utc(spark)
    entries = tsj.entries_of(tsj.journal_rows(spark, root))
    return issue_timeline(Tracker(spark, root), read_table(spark, root, "issue_history"), entries)
