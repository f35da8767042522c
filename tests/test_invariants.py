"""Results do not depend on how the input is partitioned or ordered."""

from collections import Counter

from pyspark.sql import functions as F

from worklog.plans import timesheets as tsj
from worklog.sources.tables import  read_table


def _multiset(df):
    return Counter(map(tuple, df.collect()))


def test_timesheets_survive_repartitioning(spark, odd):
    rows = tsj.journal_rows(spark, odd)
    shuffled = rows.repartition(11, F.rand(seed=7))
    assert _multiset(tsj.weekly_timesheet(rows).select("author", "week_start", "timesheet")) == _multiset(
        tsj.weekly_timesheet(shuffled).select("author", "week_start", "timesheet")
    )
    assert _multiset(tsj.entries_of(rows)) == _multiset(tsj.entries_of(shuffled))
