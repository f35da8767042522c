import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from worklog.operators import journal_text as jt
from worklog.operators import timesheet as ts
from worklog.plans import timesheets as tsj

# Worked example: three journals of one author (invented for the test).
JOURNALS = [
    ("ana", dt.date(2024, 1, 8),
     "20240108 - Mon\r\n# M0000101 - Export\r\nTSTime: 1.5\r\nTSProject: Web\r\n## M0000102 - Login: phase 2\r\n"
     "prose\r\nTSTime: 2\r\nTSProject: Web\r\n# M0000103 - Zero\r\nTSTime: 0\r\nTSProject: Ops\r\n"
     "# M0000104 - Swapped\r\nTSProject: Ops\r\nTSTime: 3\r\n"),
    ("ana", dt.date(2024, 1, 9),
     "20240109 - Tue\n# M0000105 - Decimal zero\nTSTime: 0.0\nTSProject: Ops\n# M0000101 - Export\nTSTime: 1:30\n"
     "TSProject: Web\n# 0000106 - No prefix\nTSTime: 4\nTSProject: Web\n"),
    ("ana", dt.date(2024, 1, 14), "20240114 - Sun\n# M0000101 - Next week\nTSTime: 8\nTSProject: Web\n"),
]
EXPECTED = {
    "TSProjects": [
        {"TSProject": "Web", "Days": {
            "Mon": {"TSTotalTime": 3.5, "H1s": "M0000101 - Export, M0000102 - Login"},
            "Tue": {"TSTotalTime": 1, "H1s": "M0000101 - Export"}}},
        {"TSProject": "Ops", "Days": {"Tue": {"TSTotalTime": 0, "H1s": "M0000105 - Decimal zero"}}},
    ],
    "Stats": {"Days": {"Mon": {"TSTotalTime": 3.5}, "Tue": {"TSTotalTime": 1}}, "TSTotalTime": 4.5},
}


def _journals(spark):
    return spark.createDataFrame(JOURNALS, "author string, journal_date date, body string")


def test_worked_example_timesheet(spark):
    sheets = tsj.weekly_timesheet(_journals(spark)).where(F.col("week_start") == dt.date(2024, 1, 7)).collect()
    assert len(sheets) == 1
    doc = json.loads(sheets[0].timesheet)
    assert doc == EXPECTED
    assert list(doc["TSProjects"][0]["Days"]) == ["Mon", "Tue"]


def test_hours_parsing(spark):
    values = ["1.5", "1:30", "2h", "?", "0.0", "00", "-1", "1e1", "1,5", " 1 ", ".5", "1.", "+2"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.h for r in df.select(jt.parse_hours(F.trim("v")).alias("h")).collect()]
    assert [float(x) for x in got] == [1.5, 1, 2, 0, 0, 0, -1, 10, 1, 1, 0.5, 1, 2]


def test_totals_reconcile(spark, sf001):
    entries = tsj.entries_of(tsj.journal_rows(spark, sf001))
    pdh = ts.project_day_hours(entries).groupBy("author", "journal_date").agg(F.sum("hours").alias("a"))
    daily = ts.daily_hours(entries).select("author", "journal_date", F.col("hours").alias("b"))
    assert pdh.join(daily, ["author", "journal_date"], "full").where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    stats = ts.timesheet_stats(ts.daily_hours(entries))
    days = stats.where("level = 'day'").groupBy("author", "week_start").agg(F.sum("hours").alias("d"))
    weeks = stats.where("level = 'week'").select("author", "week_start", F.col("hours").alias("w"))
    assert days.join(weeks, ["author", "week_start"], "full").where(~F.col("d").eqNullSafe(F.col("w"))).count() == 0


def test_week_log_route_equals_journal_route(spark, sf001, odd):
    for root in (sf001, odd):
        direct = tsj.entries_of(tsj.journal_rows(spark, root)).select(
            "author", "journal_date", "seq", "heading", "hours", "project"
        )
        via_log = tsj.week_log_entries_job(spark, root).select(
            "author", "journal_date", "seq", "heading", "hours", "project"
        )
        assert Counter(map(tuple, direct.collect())) == Counter(map(tuple, via_log.collect()))


def test_week_log_sections_cover_seven_days(spark, sf001):
    sections = tsj.week_log_sections_job(spark, sf001)
    per_week = sections.groupBy("author", "week_start").agg(F.count("*").alias("n"), F.count("hi").alias("bounded"))
    assert per_week.where("n != 7 OR bounded != 6").count() == 0
    log = tsj.combined_week_log_job(spark, sf001)
    titles = log.where("is_title").groupBy("author", "week_start").count()
    assert titles.where("count != 7").count() == 0


def test_timesheet_json_matches_parts(spark, sf001):
    sheets = tsj.weekly_timesheet_job(spark, sf001).collect()
    weekly = {(r.author, r.week_start): float(r.hours) for r in tsj.weekly_hours_job(spark, sf001).collect()}
    assert len(sheets) == len(weekly)
    for r in sheets:
        doc = json.loads(r.timesheet)
        assert abs(doc["Stats"]["TSTotalTime"] - weekly[(r.author, r.week_start)]) < 1e-9
        firsts = [min(p["Days"]) for p in doc["TSProjects"]]
        assert len(firsts) == len({p["TSProject"] for p in doc["TSProjects"]})


def test_week_for_date_equals_full_run(spark, sf001):
    week = tsj.weekly_timesheet_for_date_job(spark, sf001)
    full = tsj.weekly_timesheet_job(spark, sf001).where(F.col("week_start") == dt.date(2024, 3, 10))
    assert sorted(map(tuple, week.collect())) == sorted(map(tuple, full.collect()))
