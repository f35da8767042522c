"""Issue-tracker building blocks: open issues, newest notes, reminders and replies.

Design notes for large exports:

* "Newest note per key" is a ``max(struct(date_submitted, id, ...))``
  aggregation, not a window.  It is computed partially on the map side, so a hot
  issue (one ticket may collect a large share of all notes) reaches the shuffle
  as one row per map task instead of all its notes.
* ``max``/``min`` ignore exact repeats of a note row, so no de-duplication
  shuffle is needed before them; counts de-duplicate on the note id.
* Lookups of statuses, projects and exclusion lists broadcast after a size
  check (``small_side``); users and texts grow with the data and are left to
  the planner and adaptive execution.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklog.functions.text import is_open_status, normalized_name
from worklog.operators.sizing import small_side

# A recipient id is a run of digits with '|' directly on both sides.
RECIPIENT_PATTERN = r"(?<=\|)([0-9]+)(?=\|)"
REMINDER_TYPE = 1


def distinct_notes(notes: DataFrame) -> DataFrame:
    """One row per note id; rows equal in id are exact copies."""
    return notes.dropDuplicates(["id"])


def with_status(issues: DataFrame, statuses: DataFrame) -> DataFrame:
    """Left lookup of the status name; unknown codes keep a NULL name."""
    st = small_side(statuses.select(F.col("status_id"), F.col("status_name")))
    return issues.join(st, issues["status"] == st["status_id"], "left").drop("status_id")


def with_project(issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Left lookup of the project name; unknown projects keep a NULL name."""
    pj = small_side(projects.select(F.col("id").alias("_pid"), F.col("name").alias("project")))
    return issues.join(pj, issues["project_id"] == pj["_pid"], "left").drop("_pid")


def open_issues(issues: DataFrame, statuses: DataFrame) -> DataFrame:
    """Issues whose status name is not 'closed'; unknown and resolved ones stay."""
    return with_status(issues, statuses).where(is_open_status("status_name"))


def closed_issues(issues: DataFrame, statuses: DataFrame) -> DataFrame:
    return with_status(issues, statuses).where(~is_open_status("status_name"))


def id_list(spark: SparkSession, ids: Iterable[int | None] | None, name: str) -> DataFrame:
    rows = [(None if i is None else int(i),) for i in (ids or [])]
    schema = T.StructType([T.StructField(name, T.LongType(), True)])
    return spark.createDataFrame(rows, schema)


def name_list(spark: SparkSession, names: Iterable[str | None] | None, name: str) -> DataFrame:
    rows = [(n,) for n in (names or [])]
    schema = T.StructType([T.StructField(name, T.StringType(), True)])
    return spark.createDataFrame(rows, schema)


def exclude_issues(issues: DataFrame, excluded: DataFrame | None, id_col: str = "id") -> DataFrame:
    """Anti join on the issue id; a NULL in the list excludes nothing."""
    if excluded is None:
        return issues
    ex = small_side(excluded.select(F.col(excluded.columns[0]).alias("_ex_id")).where(F.col("_ex_id").isNotNull()))
    return issues.join(ex, issues[id_col] == ex["_ex_id"], "left_anti")


def exclude_projects(
    issues: DataFrame, projects: DataFrame, excluded_names: DataFrame | None
) -> DataFrame:
    """Drop issues whose project name is in the list (case and trailing spaces ignored).

    Issues whose project is unknown are kept; a NULL name excludes nothing.
    """
    if excluded_names is None:
        return issues
    names = excluded_names.select(normalized_name(F.col(excluded_names.columns[0])).alias("_n")).where(
        F.col("_n").isNotNull()
    )
    ex_ids = projects.join(small_side(names), normalized_name("name") == F.col("_n"), "left_semi").select(
        F.col("id").alias("_ex_pid")
    )
    return issues.join(small_side(ex_ids), issues["project_id"] == F.col("_ex_pid"), "left_anti")


def issues_by_assignee(issues: DataFrame, users: DataFrame, username: str | None = None) -> DataFrame:
    """Issues with their handler's login; unassigned issues and unknown handlers drop out."""
    u = users.select(F.col("id").alias("_uid"), F.col("username"))
    if username is not None:
        u = u.where(normalized_name("username") == normalized_name(F.lit(username)))
    return issues.join(u, issues["handler_id"] == u["_uid"], "inner").drop("_uid")


def latest_note(notes: DataFrame, keys: list[str]) -> DataFrame:
    """Newest note per key: greatest ``date_submitted``, ties to the higher note id.

    Returns ``keys`` plus note_id, reporter_id, bugnote_text_id, note_type and
    date_submitted of that note.
    """
    newest = F.max(
        F.struct(
            F.col("date_submitted"),
            F.col("id"),
            F.col("reporter_id"),
            F.col("bugnote_text_id"),
            F.col("note_type"),
        )
    ).alias("_m")
    return notes.groupBy(*keys).agg(newest).select(
        *keys,
        F.col("_m.id").alias("note_id"),
        F.col("_m.reporter_id").alias("reporter_id"),
        F.col("_m.bugnote_text_id").alias("bugnote_text_id"),
        F.col("_m.note_type").alias("note_type"),
        F.col("_m.date_submitted").alias("date_submitted"),
    )


def reminder_notes(notes: DataFrame) -> DataFrame:
    return notes.where(F.col("note_type") == REMINDER_TYPE)


def addressed_reminders(notes: DataFrame) -> DataFrame:
    """One row per reminder note and id in its recipient list, with the id as text in ``recipient``."""
    recipients = F.array_distinct(F.regexp_extract_all(F.col("note_attr"), F.lit(RECIPIENT_PATTERN), 1))
    return reminder_notes(notes).select(
        F.col("id").alias("note_id"),
        "bug_id",
        "reporter_id",
        "bugnote_text_id",
        "date_submitted",
        F.explode(recipients).alias("recipient"),
    )


def with_recipient(reminders: DataFrame, users: DataFrame, username: str | None = None) -> DataFrame:
    """The user behind each ``recipient``; ids without a user drop out."""
    u = users.select(
        F.col("id").alias("user_id"), F.col("id").cast("string").alias("recipient"), F.col("username")
    )
    if username is not None:
        u = u.where(normalized_name("username") == normalized_name(F.lit(username)))
    return reminders.join(u, "recipient", "inner").drop("recipient")


def reminder_recipients(notes: DataFrame, users: DataFrame, username: str | None = None) -> DataFrame:
    """One row per (reminder note, addressed existing user).

    The recipient list is exploded and equi-joined on the id written as text,
    instead of testing every user against every reminder with LIKE.  A user
    listed twice in one reminder gives one row; repeated note rows give one row.
    """
    return with_recipient(addressed_reminders(notes), users, username).dropDuplicates(["note_id", "user_id"])


def newest_reminder_per_pair(notes: DataFrame, users: DataFrame, username: str | None = None) -> DataFrame:
    """Per (addressed user, issue): the newest reminder (time, then note id), of one user if named.

    Columns: user_id, bug_id, note_epoch, note_id, reporter_id, bugnote_text_id.
    """
    rcpt = reminder_recipients(notes, users, username)
    return newest_reminder(rcpt, "user_id").select("user_id", "bug_id", "_m.*")


def newest_reminder(reminders: DataFrame, recipient: str) -> DataFrame:
    """Per (``recipient``, issue): the newest reminder as the struct ``_m``.

    A ``max`` aggregation: repeated or re-delivered rows do not change it, and
    results over parts of the notes merge by taking the max again.
    """
    return reminders.groupBy(recipient, "bug_id").agg(
        F.max(
            F.struct(
                F.col("date_submitted").alias("note_epoch"),
                F.col("note_id"),
                F.col("reporter_id"),
                F.col("bugnote_text_id"),
            )
        ).alias("_m")
    )


def last_note_by_writer(notes: DataFrame) -> DataFrame:
    """Latest note time of every (issue, writer) pair, any note type."""
    return notes.groupBy("bug_id", F.col("reporter_id").alias("user_id")).agg(
        F.max("date_submitted").alias("last_note_epoch")
    )


def attach_replies(
    reminders: DataFrame,
    notes: DataFrame,
    reminded_col: str = "date_submitted",
    prefilter: bool = False,
    broadcast_pairs: bool = False,
) -> DataFrame:
    """Add the recipient's latest note on the issue and, if strictly later, the reply.

    A correlated "latest later note" lookup is pre-aggregated once per
    (issue, writer): the latest later note exists exactly when the latest note
    is later.  With ``prefilter`` only notes of the reminders' (issue, user)
    pairs are aggregated, for when the reminders are a short list.
    """
    if prefilter:
        pairs = reminders.select("bug_id", F.col("user_id").alias("reporter_id")).distinct()
        if broadcast_pairs:
            pairs = F.broadcast(pairs)
        notes = notes.join(pairs, ["bug_id", "reporter_id"], "left_semi")
    return attach_last_notes(reminders, last_note_by_writer(notes), reminded_col)


def attach_last_notes(reminders: DataFrame, last_notes: DataFrame, reminded_col: str = "date_submitted") -> DataFrame:
    """Join (issue, writer) latest-note times and derive the reply."""
    out = reminders.join(last_notes, ["bug_id", "user_id"], "left")
    return out.withColumn(
        "reply_epoch",
        F.when(F.col("last_note_epoch") > F.col(reminded_col), F.col("last_note_epoch")),
    )


def top_k_per_group(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows per group in ``order`` and number them.

    ``rank`` counts from 1 in ``order``; ``position`` lists the kept rows in the
    exact reverse order (oldest first), and ``kept`` is the group's kept count.
    The rank filter right after the window lets Spark apply a per-partition group
    limit before the shuffle, so a hot group ships at most ``k`` rows per task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    kept = F.count(F.lit(1)).over(Window.partitionBy(group))
    return ranked.withColumn("kept", kept).withColumn(
        "position", (F.col("kept") + 1 - F.col("rank")).cast("int")
    )


def with_note_text(
    df: DataFrame,
    texts: DataFrame,
    text_id_col: str = "bugnote_text_id",
    prefilter: bool = True,
    broadcast_needed: bool = False,
) -> DataFrame:
    """Left lookup of the note text by text id.

    With ``prefilter`` the text table is first semi-joined with the ids ``df``
    needs, so the large table is scanned once and filtered map-side (the id
    list is the small side), and only the needed texts meet ``df``.  Use it
    when ``df`` needs far fewer texts than the table holds.  Pass
    ``broadcast_needed`` only when the caller has bounded the rows of ``df``.
    """
    t = texts.select(F.col("id").alias("_tid"), F.col("note"))
    if prefilter:
        needed = df.select(F.col(text_id_col).alias("_need")).where(F.col("_need").isNotNull()).distinct()
        if broadcast_needed:
            needed = F.broadcast(needed)
        t = t.join(needed, t["_tid"] == needed["_need"], "left_semi")
    return df.join(t, df[text_id_col] == t["_tid"], "left").drop("_tid")


def with_author(df: DataFrame, users: DataFrame, reporter_col: str = "reporter_id") -> DataFrame:
    """Left lookup of the writer's real name and login."""
    u = users.select(
        F.col("id").alias("_aid"), F.col("realname").alias("_realname"), F.col("username").alias("_login")
    )
    return df.join(u, df[reporter_col] == u["_aid"], "left").drop("_aid")
