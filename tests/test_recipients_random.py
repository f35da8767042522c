"""Reminder recipients against LIKE-style membership on random recipient lists.

The lists are generated for the test: missing pipes, spaces, leading zeros,
repeated and unknown ids.
"""

from __future__ import annotations

import random

from worklog.operators import tracker as tr

USER_IDS = [1, 2, 3, 12, 100, 7]
PIECES = ["|1|", "|12|", "1|", "|12", "||", "| 1 |", "|012|", "|100|", "|7||3|", "|1|1|", "|999|", "x", "|2|"]


def test_random_lists_match_membership(spark):
    rng = random.Random(9)
    notes = []
    for i in range(400):
        attr = None if rng.random() < 0.05 else "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4)))
        notes.append((i, i % 17, 50, i, rng.choice([0, 1, 1, 2]), attr, 1_700_000_000 + i))
    notes += notes[:20]  # repeated rows count once
    df = spark.createDataFrame(
        notes,
        "id bigint, bug_id bigint, reporter_id bigint, bugnote_text_id bigint, note_type int, "
        "note_attr string, date_submitted bigint",
    )
    users = spark.createDataFrame([(u, f"u{u}", None) for u in USER_IDS], "id bigint, username string, realname string")
    got = sorted((r.note_id, r.user_id) for r in tr.reminder_recipients(df, users).collect())
    expected = sorted(
        {(i, u) for i, _, _, _, kind, attr, _ in notes if kind == 1 and attr for u in USER_IDS if f"|{u}|" in attr}
    )
    assert got == expected and expected
