"""Streams count users and texts that arrive after the notes that name them."""

from worklog.sources.tables import SCHEMAS
from worklog.streaming import worklists as live


def notes(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMAS["bugnotes"])


def test_user_after_the_reminder(spark):
    arrived = notes(spark, (1, 5, 2, 30, 1, 100, "|7|8|"), (2, 5, 2, 31, 1, 200, "|8|"))
    state = live.greatest(live.note_entries(arrived))
    users = lambda *ids: spark.createDataFrame([(i, f"u{i}", None) for i in ids], SCHEMAS["tracker_users"])
    newest = lambda u: {r.user_id: r.note_id for r in live.newest_reminders(state, u).collect()}
    assert newest(users(8)) == {8: 2}
    assert newest(users(7, 8)) == {7: 1, 8: 2}
