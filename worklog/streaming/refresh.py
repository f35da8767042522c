"""Timesheets kept current while journal files arrive.

``refresh_timesheets`` takes files that arrive once: days already seen count once, hours
are stored by week, and a batch reads and rewrites only the weeks it touches.

``refresh_folder_timesheets`` follows a folder of journals that authors save again and
again.  It lists the folder, reads the journals of the weeks in which a file is new,
changed or gone, and replaces these weeks.  The list it worked by is kept, so that a
restart goes on from there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from worklog.functions.dates import week_start
from worklog.operators import journal_text as jt
from worklog.operators import timesheet as ts
from worklog.session import run_folder, use_utc
from worklog.sources import journals as js
from worklog.sources.author_folders import author_files, opens, with_texts
from worklog.sources.sinks import write_timesheets
from worklog.sources.text_files import listed_files, text_files
from worklog.sources.versions import OwnVersions, latest_version, version_path
from worklog.streaming import batches as bt
from worklog.streaming.ingest import ingest_journals

#: What tells one state of a file from another.
LISTED = ["author", "file_name", "modified_at", "length"]


def refresh_timesheets(
    spark: SparkSession,
    files_stream: DataFrame,
    folder: str,
    checkpoint: str,
    refresh: str | None = bt.DEFAULT_REFRESH,
):
    """Ingest journal files and keep per-day project hours and weekly JSON timesheets current."""
    pdh_store = f"{folder}/project_day_hours"

    def on_new(journals: DataFrame, batch_id: int) -> None:
        hours = ts.with_week(jt.project_days(journals))
        bt.write_batch(hours, pdh_store, batch_id, partition_by=["week_start"])
        # The weeks that this batch touched: a short list that limits the read to their folders.
        weeks = [r["week_start"] for r in journals.select(week_start("journal_date").alias("week_start")).distinct().collect()]
        stored = bt.read_store(spark, pdh_store)
        if stored is None or not weeks:
            return
        docs = ts.timesheet_documents(stored.where(F.col("week_start").isin(weeks)))
        write_timesheets(docs, f"{folder}/timesheets", only_present_weeks=True)

    return ingest_journals(
        spark,
        files_stream,
        f"{folder}/journals",
        f"{folder}/quarantine",
        checkpoint,
        refresh,
        on_new_journals=on_new,
    )


def current_project_day_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day project hours kept by the stream; empty before the first journal."""
    stored = bt.read_store(spark, f"{folder}/project_day_hours")
    if stored is None:
        return spark.createDataFrame(
            [], "author string, week_start date, journal_date date, day string, project string, "
            "hours decimal(18,4), headings string"
        )
    return stored.select("author", F.col("week_start").cast("date").alias("week_start"), "journal_date", "day", "project", "hours", "headings")


def timesheet_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Drain the journal files under ``root``; return the per-day project hours kept current."""
    use_utc(spark)
    folder = run_folder(spark, "timesheet_stream")
    q = refresh_timesheets(
        spark, bt.stream_table(spark, root, "journal_files"), folder, f"{folder}/checkpoint", refresh=None
    )
    q.awaitTermination()
    return current_project_day_hours(spark, folder)


#: Beyond this many days the folder is read as a whole and filtered by file name.
MAX_DAYS_TO_NAME = 700
#: What one task reads at most, but for a single larger file.
FILES_PER_TASK, BYTES_PER_TASK = 1_000, 64 << 20


def _files_of(spark: SparkSession, journals: str) -> DataFrame:
    """``LISTED`` of all files but empty and hidden ones, and their ``path`` where tasks can read them by it.

    Tasks list the authors' folders, since Spark's file sources bring an entry for every
    file to Spark's driver.  Only stores that pyarrow does not open are left to these.
    """
    if not opens(journals):
        return listed_files(spark, journals).withColumn("path", F.lit(None).cast("string"))
    return author_files(spark, journals).where(r"length > 0 AND NOT path RLIKE '(^|/)[._]'").select(*LISTED, "path")


def _weeks_changed(before: DataFrame | None, now: DataFrame) -> list[dt.date]:
    """The weeks with a journal file that differs between two lists of files."""
    now = now.select(*LISTED, F.lit(1).alias("n"))
    files = now if before is None else now.unionByName(before.select(*LISTED, F.lit(-1).alias("n")))
    differing = files.groupBy(*LISTED).agg(F.sum("n").alias("n")).where("n <> 0")
    named = differing.where(js.journal_reason("file_name", None).isNull())
    return [r[0] for r in named.select(week_start(js.name_date())).distinct().collect()]


def _journals_of(spark: SparkSession, journals: str, files: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """The journals of ``weeks`` among ``files``, with their newest content."""
    if opens(journals):
        named = files.where(js.journal_reason("file_name", None).isNull() & week_start(js.name_date()).isin(weeks))
        n, size = named.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        tasks = max(-(-n // FILES_PER_TASK), -(-size // BYTES_PER_TASK), min(n, spark.sparkContext.defaultParallelism), 1)
        return js.journal_rows(with_texts(named.repartition(tasks, "path"), journals, gone_ok=True))
    days = [week + dt.timedelta(days=i) for week in weeks for i in range(7)]
    names = "{%s} - ???.md" % ",".join(d.strftime("%Y%m%d") for d in days) if len(days) <= MAX_DAYS_TO_NAME else "*"
    found = js.journal_rows(text_files(spark, journals, names))
    return found.where(week_start("journal_date").isin(weeks))


def refresh_folder_timesheets(
    spark: SparkSession, journals: str, folder: str, versions: OwnVersions | None = None
) -> int:
    """Bring hours and timesheets under ``folder`` in line with the journal files; returns the weeks changed.

    A file's newest content counts.  A file that was emptied or removed has no hours.
    ``versions`` drops lists of earlier calls.
    """
    lists, weeks_path, sheets = f"{folder}/files", f"{folder}/project_day_hours", f"{folder}/timesheets"
    last = latest_version(spark, lists)
    number = int(last.rsplit("=", 1)[1]) + 1 if last else 0
    _files_of(spark, journals).write.mode("overwrite").parquet(version_path(f"{lists}-seen", number))
    now = spark.read.parquet(version_path(f"{lists}-seen", number))
    weeks = _weeks_changed(spark.read.parquet(last) if last else None, now)
    if weeks:
        hours = ts.with_week(jt.project_days(_journals_of(spark, journals, now, weeks))).persist()
        filled = {r["week_start"] for r in hours.select("week_start").distinct().collect()}
        # Ranges keep a week in few files, however many tasks there are.
        by_week = hours.repartitionByRange("week_start", "author").write.partitionBy("week_start")
        by_week.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(weeks_path)
        write_timesheets(ts.timesheet_documents(hours), sheets, only_present_weeks=True)
        # A week that lost its last entry is no partition of what was just written.
        for week in set(weeks) - filled:
            nothing = hours.drop("week_start").limit(0)
            nothing.write.mode("overwrite").parquet(f"{weeks_path}/week_start={week}")
            nothing.select("author").write.mode("overwrite").json(f"{sheets}/week_start={week}")
        hours.unpersist()
    misnamed = now.withColumn("reason", js.journal_reason("file_name", None)).where("reason IS NOT NULL")
    misnamed.select("author", "file_name", "reason").write.mode("overwrite").parquet(
        version_path(f"{folder}/quarantine", number)
    )
    # Written last: a run that fails before does its weeks again.
    now.write.mode("overwrite").parquet(version_path(lists, number))
    if versions is not None:
        for path in (lists, f"{lists}-seen", f"{folder}/quarantine"):
            versions.written(path, number)
    return len(weeks)


def follow_folder_timesheets(
    spark: SparkSession, journals: str, folder: str, refresh: str = bt.DEFAULT_REFRESH
) -> StreamingQuery:
    """Run ``refresh_folder_timesheets`` every ``refresh``."""
    clock = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    # The clock has no past to go on from; progress is in the list of files.
    checkpoint = f"{folder}/clock/{uuid.uuid4().hex}"
    versions = OwnVersions(spark)
    on_tick = lambda _ticks, _number: refresh_folder_timesheets(spark, journals, folder, versions)
    return bt.start(clock, on_tick, checkpoint, refresh)
