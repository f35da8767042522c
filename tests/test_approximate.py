"""Approximate aggregates against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from worklog.plans import tracker_reports as trep

from compare import duckdb_rows
from data_folders import data_dir

LATENCIES_SQL = """
WITH r AS (
  SELECT DISTINCT n.id AS note_id, u.id AS user_id, u.username, n.bug_id, n.date_submitted
  FROM bugnotes n
  JOIN tracker_users u ON n.note_attr LIKE '%|' || CAST(u.id AS VARCHAR) || '|%'
  WHERE n.note_type = 1
), l AS (
  SELECT r.*, (SELECT max(n2.date_submitted) FROM bugnotes n2
               WHERE n2.bug_id = r.bug_id AND n2.reporter_id = r.user_id) AS last_epoch
  FROM r
)
SELECT username, last_epoch - date_submitted AS latency FROM l WHERE last_epoch > date_submitted
"""

WRITERS_SQL = """
WITH notes AS (SELECT DISTINCT * FROM bugnotes)
SELECT p.name AS project, CAST(date_trunc('month', make_timestamp(n.date_submitted * 1000000)) AS DATE) AS month,
       count(*) AS notes, count(DISTINCT n.reporter_id) AS writers
FROM notes n LEFT JOIN issues i ON i.id = n.bug_id LEFT JOIN tracker_projects p ON p.id = i.project_id
GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_reply_latency_quantiles_within_rank_error(spark, folder):
    root = data_dir(folder)
    _, rows = duckdb_rows(root, LATENCIES_SQL)
    per_user: dict[str, list[int]] = {}
    for user, latency in rows:
        per_user.setdefault(user, []).append(latency)
    got = {r.username: r for r in trep.reply_latency_quantiles_job(spark, root).collect()}
    assert set(got) == set(per_user)
    for user, values in per_user.items():
        values.sort()
        n = len(values)
        assert got[user].replied == n
        for q, value in ((0.5, got[user].p50_seconds), (0.9, got[user].p90_seconds)):
            target = math.ceil(q * n)
            tolerance = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{user}: {value} is not one of the user's latencies"
            assert min(abs(r - target) for r in ranks) <= tolerance


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_monthly_writers_within_error(spark, folder):
    root = data_dir(folder)
    _, rows = duckdb_rows(root, WRITERS_SQL)
    exact = {(p, m): (notes, writers) for p, m, notes, writers in rows}
    got = {(r.project, r.month): (r.notes, r.writers_approx) for r in trep.monthly_writers_approx_job(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (notes, writers) in exact.items():
        g_notes, g_writers = got[key]
        assert g_notes == notes
        bound = 1 if writers < 20 else 0.05 * writers
        assert abs(g_writers - writers) <= bound
