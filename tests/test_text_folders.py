"""Journals and task exports that lie as files give the rows of the tables that list them."""

from __future__ import annotations

import os
import re
import time

import pyarrow.parquet as pq

from worklog.operators import journal_text as jt
from worklog.operators import timesheet as ts
from worklog.sources import journals as js
from worklog.sources.tables import read_table
from worklog.streaming import refresh


def save(folder: str, author: str, name: str, text: str) -> str:
    os.makedirs(f"{folder}/author={author}", exist_ok=True)
    path = f"{folder}/author={author}/{name}"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


ENTRY = "20240311 - Mon\r\n# M0000012 - fix\r\nTSTime: {}\r\nTSProject: Alpha\r\n"


def test_timesheets_follow_files_that_change(spark, scratch_dir):
    """The journals are made up for the test."""
    journals, folder = f"{scratch_dir}/journals", f"{scratch_dir}/out"
    hours = lambda: {
        (r.author, str(r.journal_date)): float(r.hours) for r in refresh.current_project_day_hours(spark, folder).collect()
    }
    go = lambda: refresh.refresh_folder_timesheets(spark, journals, folder)
    monday = save(journals, "ann", "20240311 - Mon.md", ENTRY.format(0))
    save(journals, "12", "20240312 - Tue.md", ENTRY.format(3))
    save(journals, "ann", "20240319 - Tue.md", ENTRY.format(4))
    save(journals, "ann", "notes.md", ENTRY.format(100))
    assert go() == 2
    assert hours() == {("12", "2024-03-12"): 3, ("ann", "2024-03-19"): 4}
    assert go() == 0
    time.sleep(0.01)
    save(journals, "ann", "20240311 - Mon.md", ENTRY.format(7))
    later = os.path.getmtime(f"{folder}/timesheets/week_start=2024-03-17")
    assert go() == 1
    assert hours() == {("ann", "2024-03-11"): 7, ("12", "2024-03-12"): 3, ("ann", "2024-03-19"): 4}
    assert os.path.getmtime(f"{folder}/timesheets/week_start=2024-03-17") == later
    # Emptied files are missing days, and so are weeks in which no entry is left.
    save(journals, "ann", "20240319 - Tue.md", "")
    os.remove(monday)
    assert go() == 2
    assert hours() == {("12", "2024-03-12"): 3}
    assert [r.author for r in spark.read.json(f"{folder}/timesheets").collect()] == ["12"]
    bad = spark.read.parquet(f"{folder}/quarantine/version=2").collect()
    assert [(r.file_name, r.reason) for r in bad] == [("notes.md", js.REASON_BAD_NAME)]


def test_tasks_list_and_read_the_journals(spark, scratch_dir, monkeypatch):
    """The journals are made up for the test."""
    journals, folder = f"{scratch_dir}/journals", f"{scratch_dir}/out"
    for i in range(40):
        save(journals, f"a{i}", "20240311 - Mon.md", ENTRY.format(i + 1))
        save(journals, f"a{i}", ".20240312 - Tue.md", ENTRY.format(50))

    def through_the_driver(*_args, **_options):
        raise AssertionError("Spark's file sources bring an entry for every file to Spark's driver")

    monkeypatch.setattr(refresh, "listed_files", through_the_driver)
    monkeypatch.setattr(refresh, "text_files", through_the_driver)
    assert refresh.refresh_folder_timesheets(spark, journals, folder) == 1
    got = {r.author: float(r.hours) for r in refresh.current_project_day_hours(spark, folder).collect()}
    assert got == {f"a{i}": i + 1 for i in range(40)}
    # A week lies in few files, however many tasks read its journals.
    assert len([f for f in os.listdir(f"{folder}/project_day_hours/week_start=2024-03-10") if f.endswith(".parquet")]) == 1


def test_stores_that_only_spark_opens(spark, scratch_dir, monkeypatch):
    """The journals are made up for the test."""
    journals, folder = f"{scratch_dir}/journals", f"{scratch_dir}/out"
    monkeypatch.setattr(refresh, "opens", lambda _root: False)
    save(journals, "ann", "20240311 - Mon.md", ENTRY.format(2))
    assert refresh.refresh_folder_timesheets(spark, journals, folder) == 1
    save(journals, "bob", "20240319 - Tue.md", ENTRY.format(3))
    assert refresh.refresh_folder_timesheets(spark, journals, folder) == 1
    got = {r.author: float(r.hours) for r in refresh.current_project_day_hours(spark, folder).collect()}
    assert got == {"ann": 2, "bob": 3}


def test_batch_reads_only_its_week(spark, scratch_dir):
    hours = jt.project_days(
        spark.createDataFrame(
            [("a", f"202403{d} - x", ENTRY.format(1)) for d in (11, 19)], "author string, file_name string, body string"
        ).withColumn("journal_date", js.name_date())
    )
    refresh.bt.write_batch(ts.with_week(hours), scratch_dir, 0, partition_by=["week_start"])
    stored = spark.read.parquet(scratch_dir)
    one = stored.where("week_start IN (DATE '2024-03-10')")
    assert len(one.select("author", "_metadata.file_path").distinct().collect()) == 1
    assert re.search(r"PartitionFilters: \[[^]]*week_start", one._jdf.queryExecution().toString())
