"""Notes stored by issue: the same lists, without shuffling the notes."""

from __future__ import annotations

from collections import Counter

from worklog.operators import tracker as tr
from worklog.sources.issue_notes import IssueNotes
from worklog.sources.tables import Tracker
from worklog.sources.tracker_jdbc import balanced_stripes


def rows(df):
    return Counter(map(tuple, df.select(*sorted(df.columns)).collect()))


def test_reports_over_stored_notes(spark, sf001, scratch_dir):
    notes = tr.distinct_notes(Tracker(spark, sf001).notes)
    total = notes.count()
    written = IssueNotes.write(notes, f"{scratch_dir}/notes", notes_per_bucket=total // 20)
    # The standing issue with a tenth of all notes outgrows a bucket.
    assert written.busy.select("bug_id").distinct().count() >= 1
    for stored in (written, IssueNotes.open(spark, f"{scratch_dir}/notes")):
        assert rows(stored.notes()) == rows(notes)
        assert rows(stored.newest_notes()) == rows(tr.latest_note(notes, ["bug_id"]))
        assert rows(stored.last_notes()) == rows(tr.last_note_by_writer(notes))
        for plan in (tr.latest_note(stored.quiet, ["bug_id"]), tr.last_note_by_writer(stored.quiet)):
            assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()


def test_no_notes(spark, scratch_dir, sf0001):
    notes = Tracker(spark, sf0001).notes.limit(0)
    stored = IssueNotes.write(notes, f"{scratch_dir}/none")
    assert stored.newest_notes().collect() == [] and stored.notes().schema == notes.schema


def test_stripes_of_a_table_with_gaps(spark, scratch_dir):
    """Nine tenths of the ids lie in a thousandth of their range."""
    url = f"jdbc:derby:memory:gaps{abs(hash(scratch_dir))};create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ids = [*range(5_000_000, 5_000_900), *range(1, 10_000_000, 100_000)]
    table = spark.createDataFrame([(i,) for i in ids], "id long")
    table.coalesce(1).write.jdbc(url, "t", properties=driver)
    stripes = balanced_stripes(spark, url, "t", "id", 10, driver)
    read = spark.read.jdbc(url, "t", predicates=stripes, properties=driver)
    sizes = read.rdd.glom().map(len).collect()
    assert sum(sizes) == len(ids) and max(sizes) <= 2 * len(ids) / 10 and len(sizes) <= 22
    assert Counter(r.id for r in read.collect()) == Counter(ids)
