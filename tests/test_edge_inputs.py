"""Inputs at the edge of what journals, exports and reminders may look like.  All are made up."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from worklog.plans import tracker_reports
from worklog.sources import journals as js
from worklog.sources.tables import SCHEMAS, Tracker


def test_folders_keep_logins_and_plus_signs(spark, scratch_dir):
    import pathlib

    folder = pathlib.Path(scratch_dir) / "a+b" / "author=007"
    folder.mkdir(parents=True)
    (folder / "20240311 - Mon.md").write_text("x")
    row = js.scan_journal_folder(spark, str(folder.parent)).first()
    assert row["author"] == "007" and "/a+b/" in row["path"] and row["file_name"] == "20240311 - Mon.md"


def test_reminders_escalate_by_the_second(spark):
    due = int(dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc).timestamp()) - 14 * 86400
    rows = {
        "tracker_users": [(1, "ann", None), (2, "bob", None)],
        "issue_statuses": [(10, "new")],
        "issues": [(i, 1, 1, 1, 10, "s", 0, 0) for i in (1, 2)],
        "bugnotes": [(1, 1, 2, None, 1, due, "|1|"), (2, 2, 2, None, 1, due - 1, "|1|")],
    }
    frames = {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
    found = tracker_reports.reminder_escalations(Tracker(spark, None, frames=frames)).collect()
    assert [(r["bug_id"], r["waiting_days"]) for r in found] == [(2, 14)]
