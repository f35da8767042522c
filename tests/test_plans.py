"""Physical plan checks: what the jobs ask Spark to do, read from explain()."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from worklog.plans import classification as cls
from worklog.plans import timesheets as tsj
from worklog.plans import tracker_reports as trep
from worklog.sources.tables import Tracker


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_rule_matching_tests_no_pair_of_key_and_mask(spark, sf001):
    plan = plan_of(cls.classification(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BroadcastHashJoin" in plan


def test_week_for_date_pushes_the_date_filter_into_the_scan(spark, sf001):
    df = tsj.weekly_timesheet_for_date(spark, sf001, dt.date(2024, 3, 13))
    plan = plan_of(df)
    assert "StringStartsWith(file_name,20240310)" in plan.replace(" ", "")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(trep.latest_note_per_issue(Tracker(spark, sf001)))
    notes_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "bug_id" in line]
    assert notes_scan and all("note_attr" not in line for line in notes_scan)


def test_top_k_is_limited_per_group_before_the_shuffle(spark, sf001):
    from pyspark.sql import functions as F

    from worklog.operators import tracker as tr

    t = Tracker(spark, sf001)
    issues = tr.open_issues(tr.issues_by_assignee(t.issues, t.users), t.statuses)
    top = tr.top_k_per_group(issues, "username", [F.desc("last_updated"), F.desc("id")], 15)
    tree = plan_of(top).split("\n\n")[0]
    # The tree prints parents first: a partial group limit below the exchange
    # comes after it, the final one above it comes before it.
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("WindowGroupLimit") < tree.index("Exchange") < tree.rindex("WindowGroupLimit")


def test_newest_note_is_an_aggregation_not_a_window_on_issue(spark, sf001):
    plan = plan_of(trep.latest_note_per_issue(Tracker(spark, sf001)))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
