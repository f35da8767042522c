"""Journals for missing workdays, and open issues without a journal heading."""

import datetime as dt
from worklog.plans import issue_reports as ir
from worklog.sources.tables import SCHEMAS, Tracker


def test_open_issues_without_a_heading(spark):
    issue = lambda i, handler, status: (i, 1, handler, 1, status, "x", 0, 0)
    frames = {
        "tracker_users": [(1, "ana", None), (2, "bo", None)],
        "issue_statuses": [(10, "new"), (90, "Closed ")],
        "issues": [issue(1, 1, 10), issue(2, 1, 10), issue(3, 1, 90), issue(4, 2, 10), issue(5, 1, 77), issue(6, None, 10)],
    }
    t = Tracker(spark, None, frames={n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in frames.items()})
    journals = spark.createDataFrame(
        [("ana", dt.date(2024, 1, 8), "20240108 - Mon.md", "20240108 - Mon\n## M0000001 - seen\n")],
        "author string, journal_date date, file_name string, body string",
    )
    day = dt.datetime(2024, 1, 1)
    titles = spark.createDataFrame(
        [(7, "2: A - newer", day), (8, "2: B - same time", day), (9, "2: C - old", day - dt.timedelta(days=1))],
        SCHEMAS["ticket_titles"],
    )
    rules = spark.createDataFrame([(1, "% - B-%", "Payroll")], "rule_id long, summary_mask string, project string")
    rows = {r.issue_id: r for r in ir.journal_missing_tickets(journals, t, titles, rules).collect()}
    assert sorted(rows) == [2, 5]
    assert (rows[5].title_id, rows[5].header) == (None, None)
    assert rows[2].title_id == 8
    assert rows[2].header.startswith("# M0000002 - B - same time\r\n")
