"""Timesheet aggregations: project-day hours, day and week totals, JSON documents.

Every aggregation groups by (author, day) or (author, week); Spark aggregates
partially on the map side, so no group is ever shipped whole.  Ordered string
lists (headings, projects, days) are built by sorting a per-group list of
structs, whose size is bounded by one author's week of entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklog.functions.dates import day_name, week_start

HEADING_SEPARATOR = ", "


def _ordered_join(struct_col, value_field: str, sep: str):
    """Join ``value_field`` of a list of structs in the structs' natural order."""
    return F.array_join(F.transform(F.array_sort(struct_col), lambda x: x[value_field]), sep)


def project_day_hours(entries: DataFrame) -> DataFrame:
    """Hours and headings per (author, journal_date, project); project is case-sensitive."""
    agg = entries.groupBy("author", "journal_date", "project").agg(
        F.sum("hours").cast("decimal(18,4)").alias("hours"),
        _ordered_join(F.collect_list(F.struct("seq", "heading")), "heading", HEADING_SEPARATOR).alias("headings"),
    )
    return agg.select(
        "author",
        week_start("journal_date").alias("week_start"),
        "journal_date",
        day_name("journal_date").alias("day"),
        "project",
        "hours",
        "headings",
    )


def daily_hours(entries: DataFrame) -> DataFrame:
    """Total hours and entry count per (author, journal_date)."""
    agg = entries.groupBy("author", "journal_date").agg(
        F.sum("hours").cast("decimal(18,4)").alias("hours"),
        F.count(F.lit(1)).alias("entries"),
    )
    return agg.select(
        "author",
        "journal_date",
        week_start("journal_date").alias("week_start"),
        day_name("journal_date").alias("day"),
        "hours",
        "entries",
    )


def weekly_hours(entries: DataFrame) -> DataFrame:
    """Total hours, days with entries and distinct projects per (author, week_start)."""
    return (
        entries.withColumn("week_start", week_start("journal_date"))
        .groupBy("author", "week_start")
        .agg(
            F.sum("hours").cast("decimal(18,4)").alias("hours"),
            F.countDistinct("journal_date").alias("days"),
            F.countDistinct("project").alias("projects"),
        )
    )


def timesheet_stats(hours: DataFrame) -> DataFrame:
    """Day totals and week totals as rows with a level column, in one aggregation.

    ``hours`` are rows of author, week_start, journal_date and hours, in any number per day.
    """
    levels = [["author", "week_start", "journal_date"], ["author", "week_start"]]
    of_week = F.grouping("journal_date") == 1
    totals = hours.groupingSets(levels, "author", "week_start", "journal_date").agg(
        F.sum("hours").cast("decimal(18,4)").alias("hours"),
        F.when(of_week, F.lit("week")).otherwise(F.lit("day")).alias("level"),
    )
    return totals.select("author", "week_start", "level", "journal_date", day_name("journal_date").alias("day"), "hours")


def project_order(entries: DataFrame) -> DataFrame:
    """Each week's projects with first date, week hours and their place in the timesheet."""
    agg = (
        entries.withColumn("week_start", week_start("journal_date"))
        .groupBy("author", "week_start", "project")
        .agg(F.min("journal_date").alias("first_date"), F.sum("hours").cast("decimal(18,4)").alias("hours"))
    )
    w = Window.partitionBy("author", "week_start").orderBy("first_date", "project")
    return agg.withColumn("position", F.row_number().over(w))


def with_week(project_days: DataFrame) -> DataFrame:
    """Project-day rows with week_start and day name."""
    return project_days.select(
        "author",
        week_start("journal_date").alias("week_start"),
        "journal_date",
        day_name("journal_date").alias("day"),
        "project",
        "hours",
        "headings",
    )


def timesheet_documents(pdh: DataFrame) -> DataFrame:
    """One timesheet struct ``doc`` per (author, week_start), plus its JSON text.

    doc = {TSProjects: [{TSProject, Days: {Ddd: {TSTotalTime, H1s}}}],
           Stats: {Days: {Ddd: {TSTotalTime}}, TSTotalTime}}

    One aggregation per (author, week_start) collects the week's project-day
    rows (at most seven days of projects), sorted by date then project; the
    document is then built from that list with array functions.  The first
    occurrence of each project in that order gives the project order (first
    date, then name); days follow date order.  Totals are exact decimal sums,
    written as JSON numbers.
    """
    zero = F.lit(0).cast("decimal(38,4)")
    rows = pdh.groupBy("author", "week_start").agg(
        F.array_sort(F.collect_list(F.struct("journal_date", "project", "day", "hours", "headings"))).alias("_r")
    )
    r = F.col("_r")

    def project_doc(p: Column) -> Column:
        mine = F.filter(r, lambda x: x["project"] == p)
        days = F.map_from_entries(
            F.transform(
                mine,
                lambda x: F.struct(
                    x["day"], F.struct(x["hours"].cast("double").alias("TSTotalTime"), x["headings"].alias("H1s"))
                ),
            )
        )
        return F.struct(p.alias("TSProject"), days.alias("Days"))

    def day_total(d: Column) -> Column:
        same_day = F.filter(r, lambda x: x["journal_date"] == d["journal_date"])
        total = F.aggregate(same_day, zero, lambda acc, x: (acc + x["hours"]).cast("decimal(38,4)"))
        return F.struct(d["day"], F.struct(total.cast("double").alias("TSTotalTime")))

    dates = F.array_distinct(F.transform(r, lambda x: F.struct(x["journal_date"].alias("journal_date"), x["day"].alias("day"))))
    week_total = F.aggregate(r, zero, lambda acc, x: (acc + x["hours"]).cast("decimal(38,4)"))
    doc = F.struct(
        F.transform(F.array_distinct(F.transform(r, lambda x: x["project"])), project_doc).alias("TSProjects"),
        F.struct(
            F.map_from_entries(F.transform(dates, day_total)).alias("Days"),
            week_total.cast("double").alias("TSTotalTime"),
        ).alias("Stats"),
    )
    return rows.select("author", "week_start", doc.alias("doc")).withColumn("timesheet", F.to_json("doc"))
