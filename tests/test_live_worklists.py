"""Worklists from streams equal the lists of the whole tables, and follow changes that bring no note."""

from __future__ import annotations

import glob
import os
import time

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from worklog.sources.versions import latest_version, version_path

CHANGED_ISSUES = """
SELECT i.* REPLACE (
    CASE WHEN h.bug_id IS NULL THEN i.status ELSE h.status END AS status,
    CASE WHEN h.bug_id IS NULL THEN i.handler_id ELSE h.handler_id END AS handler_id,
    CASE WHEN h.bug_id IS NULL THEN i.last_updated ELSE h.changed_at END AS last_updated)
FROM '{root}/issues.parquet' i
LEFT JOIN (
    SELECT * FROM '{root}/issue_history.parquet'
    QUALIFY row_number() OVER (PARTITION BY bug_id ORDER BY changed_at DESC, id DESC) = 1
) h ON h.bug_id = i.id
"""


def test_failed_refresh_leaves_the_last_version(spark, scratch_dir):
    rows = spark.range(3)
    rows.write.parquet(version_path(scratch_dir, 9))
    rows.write.parquet(version_path(scratch_dir, 10))
    os.makedirs(version_path(scratch_dir, 11))
    assert latest_version(spark, scratch_dir) == version_path(scratch_dir, 10)
    assert latest_version(spark, f"{scratch_dir}/none") is None
