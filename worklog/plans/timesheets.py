"""Weekly timesheets from daily journals, for every author and week at once.

Route: journal files -> usable journals (narrow filter on the name) -> token and
entry arrays inside each journal row -> exploded entries, de-duplicated on
(author, journal_date, seq) -> aggregations per day, project and week -> one
JSON document per author and week.  Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.dates import as_date, week_start
from worklog.operators import journal_text as jt
from worklog.operators import timesheet as ts
from worklog.operators import weeklog as wk
from worklog.session import run_folder, use_utc
from worklog.sources import journals as js
from worklog.sources.sinks import write_quarantine, write_timesheets
from worklog.sources.tables import read_table

DEFAULT_ANALYSIS_DATE = dt.date(2024, 3, 13)
WEEK_HOURS = 40


def journal_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "journal_files")


def journal_rows(spark: SparkSession, root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Usable journal rows, optionally only those of ``dates`` (pushed to the scan)."""
    files = journal_files(spark, root)
    if dates is not None:
        files = files.where(js.week_filter(dates))
    return js.journal_rows(files)


def entries_of(journals: DataFrame) -> DataFrame:
    """Time entries, one per (author, journal_date, seq); repeated files count once."""
    return jt.time_entries(journals).dropDuplicates(["author", "journal_date", "seq"])


def tokens_of(journals: DataFrame) -> DataFrame:
    return jt.journal_tokens(journals).dropDuplicates(["author", "journal_date", "seq"])


def week_dates(date: dt.date) -> list[dt.date]:
    """The Sunday-to-Saturday week holding ``date``."""
    sunday = date - dt.timedelta(days=(date.weekday() + 1) % 7)
    return [sunday + dt.timedelta(days=i) for i in range(7)]


def project_days_of(journals: DataFrame) -> DataFrame:
    """Project-day rows computed inside each journal; repeated files count once."""
    rows = jt.project_days(journals).dropDuplicates(["author", "journal_date", "project"])
    return ts.with_week(rows)


def weekly_timesheet(journals: DataFrame) -> DataFrame:
    """author, week_start, doc (struct) and timesheet (JSON text) per week with entries."""
    return ts.timesheet_documents(project_days_of(journals))


def weekly_timesheet_for_date(spark: SparkSession, root: str, date: dt.date | str) -> DataFrame:
    """Timesheets of every author for the week holding ``date``; only its 7 dates are read."""
    dates = week_dates(as_date(date))
    journals = journal_rows(spark, root, dates)
    sheets = weekly_timesheet(journals)
    return sheets.where(F.col("week_start") == F.lit(dates[0]))


# --- jobs ---------------------------------------------------------------------------


def journal_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Journals per (author, date), written partitioned by date; non-journals quarantined."""
    use_utc(spark)
    files = journal_files(spark, root)
    folder = run_folder(spark, "journal_scan")
    write_quarantine(js.journal_quarantine(files), f"{folder}/quarantine")
    journals = js.journal_scan(files)
    # One file per date folder instead of one per task and date, or several where a date has many journals.
    journals.hint("rebalance", F.col("journal_date")).write.mode("overwrite").partitionBy("journal_date").parquet(
        f"{folder}/journals"
    )
    stored = spark.read.schema(journals.schema).parquet(f"{folder}/journals")
    return stored.select("author", F.col("journal_date").cast("date").alias("journal_date"), "file_name", "body")


def journal_file_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Journal file rows that are not usable journals, with the first rule they break."""
    use_utc(spark)
    return js.journal_quarantine(journal_files(spark, root))


def journal_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every journal, numbered from 1 after CR removal."""
    use_utc(spark)
    # Repeated files go before their lines are split.
    return jt.journal_lines(js.journal_scan(journal_files(spark, root)))


def journal_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Heading, TSTime and TSProject tokens of every journal, split into key and value."""
    use_utc(spark)
    return tokens_of(journal_rows(spark, root)).select(
        "author", "journal_date", "seq", "line_no", "kind", "key", "value"
    )


def time_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Every time entry (heading, hours, project) of every journal."""
    use_utc(spark)
    return entries_of(journal_rows(spark, root)).select(
        "author", "journal_date", "seq", "heading", "hours", "project"
    )


def project_day_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours and headings per author, day and project."""
    use_utc(spark)
    return project_days_of(journal_rows(spark, root))


def daily_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Total hours and entries per author and day."""
    use_utc(spark)
    return ts.daily_hours(entries_of(journal_rows(spark, root)))


def weekly_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Total hours, days and projects per author and Sunday-to-Saturday week."""
    use_utc(spark)
    return ts.weekly_hours(entries_of(journal_rows(spark, root)))


def timesheet_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Day totals and week totals stacked as rows with a level column."""
    use_utc(spark)
    return ts.timesheet_stats(project_days_of(journal_rows(spark, root)))


def timesheet_project_order_job(spark: SparkSession, root: str) -> DataFrame:
    """Each week's projects with week hours and their place in the timesheet."""
    use_utc(spark)
    return ts.project_order(entries_of(journal_rows(spark, root)))


def weekly_timesheet_job(spark: SparkSession, root: str) -> DataFrame:
    """One timesheet JSON per author and week, also written as one record per author per week folder."""
    use_utc(spark)
    sheets = weekly_timesheet(journal_rows(spark, root))
    folder = run_folder(spark, "weekly_timesheet")
    sheets.write.mode("overwrite").parquet(f"{folder}/result")
    stored = spark.read.parquet(f"{folder}/result")
    write_timesheets(stored, f"{folder}/timesheets")
    return stored.select("author", "week_start", "timesheet")


def weekly_timesheet_for_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Timesheets for the week holding 2024-03-13, reading only that week's journals."""
    use_utc(spark)
    sheets = weekly_timesheet_for_date(spark, root, DEFAULT_ANALYSIS_DATE)
    folder = run_folder(spark, "weekly_timesheet_for_date")
    sheets.write.mode("overwrite").parquet(f"{folder}/result")
    stored = spark.read.parquet(f"{folder}/result")
    write_timesheets(stored, f"{folder}/timesheets")
    return stored.select("author", "week_start", "timesheet")


def combined_week_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Per author and week, seven day titles each followed by that day's token lines."""
    use_utc(spark)
    journals = journal_rows(spark, root).dropDuplicates(["author", "journal_date"])
    log = wk.combined_week_log(journals, jt.journal_tokens(journals))
    return log.select("author", "week_start", "line_no", "journal_date", "is_title", "line")


def week_log_sections_job(spark: SparkSession, root: str) -> DataFrame:
    """The half-open line range each day title of a combined week log covers."""
    use_utc(spark)
    journals = journal_rows(spark, root).dropDuplicates(["author", "journal_date"])
    return wk.week_log_sections(wk.combined_week_log(journals, jt.journal_tokens(journals)))


def week_log_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """Time entries read through the combined week logs."""
    use_utc(spark)
    journals = journal_rows(spark, root).dropDuplicates(["author", "journal_date"])
    return wk.week_log_entries(wk.combined_week_log(journals, jt.journal_tokens(journals)))


def journal_week_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """The seven days of every author's journal weeks, with titles and presence."""
    use_utc(spark)
    journals = journal_rows(spark, root).select("author", "journal_date").distinct()
    cal = wk.week_calendar(journals)
    present = journals.select("author", F.col("journal_date").alias("day_date"), F.lit(True).alias("_has"))
    out = cal.join(present, ["author", "day_date"], "left")
    return out.select(
        "author", "week_start", "day_date", "day", "title", "file_name",
        F.coalesce("_has", F.lit(False)).alias("has_journal"),
    )


def missing_workdays(files: DataFrame) -> DataFrame:
    """(author, missing_date): workdays without a usable journal inside each author's journal period."""
    journals = js.journal_rows(files).select("author", "journal_date").distinct()
    period = journals.groupBy("author").agg(F.min("journal_date").alias("_lo"), F.max("journal_date").alias("_hi"))
    days = period.select("author", F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    # dayofweek: 1 is Sunday, 7 is Saturday.
    workdays = days.where(F.dayofweek("missing_date").between(2, 6))
    return workdays.join(
        journals.withColumnRenamed("journal_date", "missing_date"), ["author", "missing_date"], "left_anti"
    )


def missing_journal_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Workdays without a usable journal, and whether another file carries the day's date."""
    use_utc(spark)
    files = journal_files(spark, root)
    missing = missing_workdays(files)
    other = files.select("author", F.substring("file_name", 1, 8).alias("_prefix")).distinct()
    out = missing.withColumn("_prefix", F.date_format("missing_date", "yyyyMMdd")).join(
        other.withColumn("_other", F.lit(True)), ["author", "_prefix"], "left"
    )
    return out.select("author", "missing_date", F.coalesce("_other", F.lit(False)).alias("has_other_file"))


def malformed_time_entries(journals: DataFrame) -> DataFrame:
    """Headings that yield no entry, and entries whose hours are not a plain number.

    Each heading is judged by the two tokens after it, inside the journal's row.  A
    heading followed by a time of exactly 0 is in order.
    """
    tokens = journals.select("author", "journal_date", jt.token_array().alias("tokens"))
    with_next = lambda t, i: F.struct(t.alias("h"), F.get("tokens", i + 1).alias("t"), F.get("tokens", i + 2).alias("p"))
    headings = F.filter(F.transform("tokens", with_next), lambda x: x["h"]["kind"] == "heading")
    found = tokens.select("author", "journal_date", F.explode(headings).alias("x"))
    timed = F.coalesce(F.col("x.t.kind") == "time", F.lit(False))
    complete = timed & F.coalesce(F.col("x.p.kind") == "project", F.lit(False))
    reason = F.when(timed & (F.col("x.t.value") == jt.ZERO_HOURS_TEXT), F.lit(None)).when(
        ~complete, F.lit("incomplete")
    ).when(~F.col("x.t.value").rlike(jt.HOURS_WHOLE_PATTERN), F.lit("unparsed_hours"))
    rows = found.select(
        "author",
        "journal_date",
        F.col("x.h.seq").alias("seq"),
        F.col("x.h.key").alias("heading"),
        reason.alias("reason"),
        F.when(complete, F.col("x.t.value")).alias("hours_text"),
    )
    return rows.where("reason IS NOT NULL").dropDuplicates(["author", "journal_date", "seq"])


def malformed_time_entries_job(spark: SparkSession, root: str) -> DataFrame:
    """What authors should mend in their journals."""
    use_utc(spark)
    return malformed_time_entries(journal_rows(spark, root))


def timesheet_corrections(files: DataFrame) -> DataFrame:
    """Per author, week and project: hours saved after the week's timesheet was made, next to those in time.

    The timesheet is made when the week's Saturday ends; a journal last saved at that
    moment or later is late with all of its entries.
    """
    journals = js.classify_journal_files(files).where(F.col("reason").isNull())
    made = F.timestamp_add("DAY", F.lit(7), week_start("journal_date").cast("timestamp"))
    late = journals.where(F.col("modified_at") >= made).select("author", "journal_date").distinct()
    days = project_days_of(js.journal_rows(files)).join(late.withColumn("late", F.lit(True)), ["author", "journal_date"], "left")
    hours = lambda which: F.coalesce(F.sum(F.when(which, F.col("hours"))), F.lit(0)).cast("decimal(18,4)")
    # One author's late days of a week.
    headings = F.array_sort(F.collect_list(F.when(F.col("late"), F.struct("journal_date", "headings"))))
    return (
        days.groupBy("author", "week_start", "project")
        .agg(
            hours(F.col("late").isNull()).alias("reported_hours"),
            hours(F.col("late")).alias("late_hours"),
            F.array_join(F.transform(headings, lambda x: x["headings"]), ts.HEADING_SEPARATOR).alias("headings"),
            F.max("late").alias("late"),
        )
        .where("late")
        .drop("late")
    )


def timesheet_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours that came after their week's timesheet, so that they can still be reported."""
    use_utc(spark)
    return timesheet_corrections(journal_files(spark, root))


def monthly_project_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours, authors and entries per project and calendar month over all authors."""
    use_utc(spark)
    e = entries_of(journal_rows(spark, root))
    return e.groupBy(F.trunc("journal_date", "month").alias("month"), "project").agg(
        F.sum("hours").cast("decimal(18,4)").alias("hours"),
        F.countDistinct("author").alias("authors"),
        F.count(F.lit(1)).alias("entries"),
    )


def ticket_hours(entries: DataFrame) -> DataFrame:
    """Hours per ticket ('M' and seven digits, the heading's first eight characters)."""
    e = entries.withColumn("ticket", F.substring("heading", 1, 8))
    return e.groupBy("ticket").agg(
        F.first(F.substring("ticket", 2, 7).cast("bigint")).alias("ticket_id"),
        F.sum("hours").cast("decimal(18,4)").alias("hours"),
        F.countDistinct("author").alias("authors"),
        F.countDistinct("author", "journal_date").alias("days"),
        F.min("journal_date").alias("first_date"),
        F.max("journal_date").alias("last_date"),
    )


def ticket_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours logged per ticket number across all journals and authors."""
    use_utc(spark)
    return ticket_hours(entries_of(journal_rows(spark, root)))


def author_week_utilization_job(spark: SparkSession, root: str) -> DataFrame:
    """Week hours against a 40-hour week, with the share of the largest project."""
    use_utc(spark)
    e = entries_of(journal_rows(spark, root)).withColumn("week_start", week_start("journal_date"))
    per_project = e.groupBy("author", "week_start", "project").agg(F.sum("hours").alias("_ph"))
    weeks = per_project.groupBy("author", "week_start").agg(
        F.sum("_ph").cast("decimal(18,4)").alias("hours"),
        F.min(F.struct((-F.col("_ph")).alias("_neg"), F.col("project"))).alias("_top"),
    )
    return weeks.select(
        "author",
        "week_start",
        "hours",
        (F.col("hours").cast("double") / F.lit(float(WEEK_HOURS))).alias("utilization"),
        F.col("_top.project").alias("top_project"),
        F.when(F.col("hours") != 0, (-F.col("_top._neg")).cast("double") / F.col("hours").cast("double")).alias(
            "top_share"
        ),
    )


LATE_EDIT_DAYS = 7


def journal_edit_lag(files: DataFrame, late_days: int = LATE_EDIT_DAYS) -> DataFrame:
    """Per author: journals, journals last modified more than ``late_days`` after their
    date (back-filled timesheets), and the largest lag in days.

    The lag is the number of days from the journal date to the UTC date of the
    file's modification time; repeated rows of one file count once.
    """
    rows = js.classify_journal_files(files).where(F.col("reason").isNull())
    per_journal = rows.groupBy("author", "journal_date").agg(F.max("modified_at").alias("_modified"))
    lag = F.datediff(F.to_date("_modified"), F.col("journal_date"))
    return per_journal.groupBy("author").agg(
        F.count(F.lit(1)).alias("journals"),
        F.count(F.when(lag > late_days, 1)).alias("late_journals"),
        F.max(lag).alias("max_lag_days"),
    )


def journal_edit_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """How long after their date each author's journals were last modified."""
    use_utc(spark)
    return journal_edit_lag(journal_files(spark, root))
