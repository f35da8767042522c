"""Waits by status and late timesheet hours against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
import pytest

from worklog.plans import issue_reports, timesheets


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stays_by_status(spark, request, folder):
    root = request.getfixturevalue(folder)
    rows = duckdb.sql(
        f"SELECT DISTINCT changed_at, id, bug_id, status FROM '{root}/issue_history.parquet' ORDER BY bug_id, changed_at, id"
    ).fetchall()
    project = dict(duckdb.sql(f"SELECT id, project_id FROM '{root}/issues.parquet'").fetchall())
    names = dict(duckdb.sql(f"SELECT id, name FROM '{root}/tracker_projects.parquet'").fetchall())
    changes = defaultdict(list)
    for at, _, issue, status in rows:
        if issue in project and (not changes[issue] or changes[issue][-1][1] != status):
            changes[issue].append((at, status))
    finished, running = defaultdict(list), defaultdict(int)
    for issue, stays in changes.items():
        for (at, status), (end, _) in zip(stays, stays[1:], strict=False):
            finished[project[issue], status].append(end - at)
        if stays:
            running[project[issue], stays[-1][1]] += 1
    got = {(r.project_id, r.status): r for r in issue_reports.project_status_waits_job(spark, root).collect()}
    assert got.keys() == finished.keys() | running.keys() and got
    for key, r in got.items():
        took = finished[key]
        assert (r.finished, r.running, r.project_name) == (len(took), running[key], names.get(key[0]))
        if took:
            assert sum(s <= r.median_seconds for s in took) >= 0.49 * len(took)
            assert sum(s >= r.median_seconds for s in took) >= 0.49 * len(took)
        else:
            assert r.median_seconds is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_late_hours(spark, request, folder):
    root = request.getfixturevalue(folder)
    saved = {}
    for author, name, at in duckdb.sql(f"SELECT author, file_name, modified_at FROM '{root}/journal_files.parquet'").fetchall():
        saved[author, name] = at
    entries = defaultdict(lambda: [0, 0, [], False])
    days = timesheets.project_day_hours_job(spark, root).collect()
    for r in sorted(days, key=lambda r: r.journal_date):
        at = saved[r.author, r.journal_date.strftime("%Y%m%d - %a.md")]
        late = at >= dt.datetime.combine(r.week_start, dt.time()) + dt.timedelta(days=7)
        of_week = entries[r.author, r.week_start, r.project]
        of_week[late] += r.hours
        if late:
            of_week[2].append(r.headings)
            of_week[3] = True
    expected = {(*k, v[0], v[1], ", ".join(v[2])) for k, v in entries.items() if v[3]}
    got = timesheets.timesheet_corrections_job(spark, root).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
