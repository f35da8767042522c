"""Worklists kept current while notes and issue changes arrive, and while nothing does.

Both lists need the greatest row per key of everything that ever arrived: the newest
note of an issue, the newest reminder of a recipient on an issue, a writer's last note
on an issue, and an issue's latest change.  One streaming aggregation keeps all four in
Spark's state store.  A batch writes only the keys that it touches, Spark drops old
versions of the state, and a maximum is the same however rows are split, repeated or
delayed.

A clock runs next to the tables' streams.  So each interval has a batch, and an issue
closed without any note, a new user or a renamed project reaches the lists at the next
refresh.  Closing an issue can bring another one into a list: the lists are built anew
from the state, not appended to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from worklog.operators import tracker as tr
from worklog.plans import worklists as wl
from worklog.session import run_folder, use_utc
from worklog.sources.sinks import write_worklist
from worklog.sources.tables import Tracker
from worklog.sources.versions import OwnVersions, latest_version, version_path
from worklog.streaming import batches as bt

REFRESH_COLUMNS = ["list"] + wl.REMINDER_COLUMNS
LISTS = ("assigned", "reminders")

KEY = ["kind", "bug_id", "who"]
NEWEST_NOTE, NEWEST_REMINDER, LAST_NOTE, LATEST_CHANGE, CLOCK = "note", "reminder", "writer", "change", "clock"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each batch stores what it changed instead of a copy of the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _entry(
    kind: str,
    at: str,
    who: Column | None = None,
    id: str | None = None,
    user_id: str | None = None,
    text_id: str | None = None,
    code: str | None = None,
) -> Column:
    """One keyed value, from columns by name.  Values compare by time, then by id."""
    numbers = {"at": at, "id": id, "user_id": user_id, "text_id": text_id, "code": code}
    return F.struct(
        F.lit(kind).alias("kind"),
        F.col("bug_id"),
        (F.lit("") if who is None else who).alias("who"),
        F.struct(*((F.col(c) if c else F.lit(None)).cast("long").alias(n) for n, c in numbers.items())).alias("value"),
    )


def note_entries(notes: DataFrame) -> DataFrame:
    """What a note can change: its issue's newest note, its writer's last note, its recipients' reminders."""
    note = {"at": "date_submitted", "id": "id", "user_id": "reporter_id", "text_id": "bugnote_text_id", "code": "note_type"}
    writer = F.col("reporter_id").cast("string")
    own = F.array(_entry(NEWEST_NOTE, **note), _entry(LAST_NOTE, at="date_submitted", who=writer))
    recipients = F.array_distinct(F.regexp_extract_all("note_attr", F.lit(tr.RECIPIENT_PATTERN), 1))
    addressed = F.when(F.col("note_type") == tr.REMINDER_TYPE, recipients)
    reminders = F.transform(addressed, lambda recipient: _entry(NEWEST_REMINDER, who=recipient, **note))
    return notes.select(F.explode(F.concat(own, F.coalesce(reminders, F.array()))).alias("e")).select("e.*")


def change_entries(changes: DataFrame) -> DataFrame:
    """An issue's status and handler from a saved change on."""
    return changes.select(
        _entry(LATEST_CHANGE, at="changed_at", id="id", user_id="handler_id", code="status").alias("e")
    ).select("e.*")


def clock_entries(spark: SparkSession) -> DataFrame:
    """A row each second, all under one key."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    ticks = ticks.select(F.lit(0).cast("long").alias("bug_id"), F.col("value").alias("tick"))
    return ticks.select(_entry(CLOCK, at="tick").alias("e")).select("e.*")


def greatest(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*KEY).agg(F.max("value").alias("value"))


def state_before(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """The state that the batches before ``batch_id`` left."""
    stored = spark.read.format("statestore").option("batchId", batch_id - 1).load(checkpoint)
    return stored.select("key.*", F.col("value.max").alias("value"))


def _of(state: DataFrame, kind: str) -> DataFrame:
    return state.where(F.col("kind") == kind)


def newest_notes(state: DataFrame) -> DataFrame:
    return _of(state, NEWEST_NOTE).select(
        "bug_id",
        F.col("value.id").alias("note_id"),
        F.col("value.user_id").alias("reporter_id"),
        F.col("value.text_id").alias("bugnote_text_id"),
        F.col("value.code").cast("int").alias("note_type"),
        F.col("value.at").alias("date_submitted"),
    )


def newest_reminders(state: DataFrame, users: DataFrame) -> DataFrame:
    """Users are looked up at each refresh, as they may be added after the reminder."""
    reminders = _of(state, NEWEST_REMINDER).select(
        F.col("who").alias("recipient"),
        "bug_id",
        F.col("value.at").alias("note_epoch"),
        F.col("value.id").alias("note_id"),
        F.col("value.user_id").alias("reporter_id"),
        F.col("value.text_id").alias("bugnote_text_id"),
    )
    return tr.with_recipient(reminders, users).drop("username")


def last_notes(state: DataFrame) -> DataFrame:
    writers = _of(state, LAST_NOTE).where("who IS NOT NULL")
    return writers.select("bug_id", F.col("who").cast("long").alias("user_id"), F.col("value.at").alias("last_note_epoch"))


def changed_issues(issues: DataFrame, state: DataFrame) -> DataFrame:
    """``issues`` with the status, handler and time of their latest change, where there is one."""
    latest = _of(state, LATEST_CHANGE).select(F.col("bug_id").alias("id"), F.col("value").alias("_latest"))
    joined = issues.join(latest, "id", "left")
    changed = F.col("_latest").isNotNull()
    return joined.select(
        *(F.col(c) for c in issues.columns if c not in ("status", "handler_id", "last_updated")),
        F.when(changed, F.col("_latest.code").cast("int")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("_latest.user_id")).otherwise(F.col("handler_id")).alias("handler_id"),
        F.when(changed, F.col("_latest.at")).otherwise(F.col("last_updated")).alias("last_updated"),
    )


def refresh_worklists(
    spark: SparkSession,
    notes_stream: DataFrame,
    root: str,
    folder: str,
    checkpoint: str,
    refresh: str | None = bt.DEFAULT_REFRESH,
    changes_stream: DataFrame | None = None,
) -> StreamingQuery:
    """Keep both worklists and their '|' snapshots under ``folder`` current.

    Refreshes every ``refresh``, whether or not anything arrived; ``None`` drains what
    is there, refreshes and stops.  With ``changes_stream`` (rows of ``issue_history``)
    issues take their status, handler and last update from their latest change.  All
    other tables are read anew from ``root`` at each refresh.
    """
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    entries = note_entries(notes_stream)
    if changes_stream is not None:
        entries = entries.unionByName(change_entries(changes_stream))
    versions = OwnVersions(spark)

    def on_batch(changed: DataFrame, batch_id: int) -> None:
        # The keys that this batch touched, with their new values.  Written first, so that the
        # streaming plan, which updates the state, runs once.
        touched = f"{folder}/touched"
        changed.write.mode("overwrite").parquet(version_path(touched, batch_id))
        versions.written(touched, batch_id)
        state = spark.read.schema(changed.schema).parquet(version_path(touched, batch_id))
        if batch_id > 0:
            # Read by several lookups below.
            state = greatest(state_before(spark, checkpoint, batch_id).unionByName(state)).persist()
        tracker = Tracker(spark, root)
        if changes_stream is not None:
            tracker = Tracker(spark, root, frames={"issues": changed_issues(tracker.issues, state)})
        lists = {
            "assigned": wl.assigned_worklist(tracker, newest_notes=newest_notes(state)),
            "reminders": wl.reminder_worklist(
                tracker, newest_reminders=newest_reminders(state, tracker.users), last_notes=last_notes(state)
            ),
        }
        for name, rows in lists.items():
            current, snapshots = f"{folder}/current/{name}", f"{folder}/snapshots/{name}"
            rows.write.mode("overwrite").parquet(version_path(current, batch_id))
            stored = spark.read.parquet(version_path(current, batch_id))
            write_worklist(stored.orderBy("username", "position"), version_path(snapshots, batch_id))
            versions.written(current, batch_id)
            versions.written(snapshots, batch_id)
        if batch_id > 0:
            state.unpersist()

    kept = greatest(entries.unionByName(clock_entries(spark)))
    return bt.start(kept, on_batch, checkpoint, refresh, output_mode="update")


def current_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Both lists as of the last complete refresh."""
    assigned, reminders = (spark.read.parquet(latest_version(spark, f"{folder}/current/{name}")) for name in LISTS)
    assigned = assigned.withColumn("reply_date", F.lit(None).cast("string"))
    both = assigned.withColumn("list", F.lit(LISTS[0])).unionByName(reminders.withColumn("list", F.lit(LISTS[1])))
    return both.select(*REFRESH_COLUMNS)


def archive_notes(
    notes_stream: DataFrame, store: str, checkpoint: str, refresh: str | None = bt.DEFAULT_REFRESH
) -> StreamingQuery:
    """Store each arriving batch of notes as it came, under its batch id."""
    return bt.start(notes_stream, lambda batch, batch_id: bt.write_batch(batch, store, batch_id), checkpoint, refresh)


def worklist_refresh_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Drain the note files under ``root`` through the refresh; return both current worklists."""
    use_utc(spark)
    folder = run_folder(spark, "worklist_refresh_stream")
    notes = bt.stream_table(spark, root, "bugnotes")
    archive = archive_notes(notes, f"{folder}/notes", f"{folder}/checkpoint-notes", refresh=None)
    refresh_worklists(spark, notes, root, folder, f"{folder}/checkpoint", refresh=None).awaitTermination()
    archive.awaitTermination()
    return current_worklists(spark, folder)


def worklist_change_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Drain notes and issue changes under ``root``; return both worklists with issues as last changed."""
    use_utc(spark)
    folder = run_folder(spark, "worklist_change_stream")
    notes, changes = (bt.stream_table(spark, root, name) for name in ("bugnotes", "issue_history"))
    refresh_worklists(
        spark, notes, root, folder, f"{folder}/checkpoint", refresh=None, changes_stream=changes
    ).awaitTermination()
    return current_worklists(spark, folder)
