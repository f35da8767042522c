"""Round trips of sources and sinks through fresh temporary folders."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
from worklog.sources import journals as js
from worklog.sources.tables import  read_table, table_path


def test_journal_folder_scan_round_trip(spark, odd, scratch_dir):
    rows = pq.read_table(table_path(odd, "journal_files")).to_pylist()
    written = {}
    for r in rows:
        folder = os.path.join(scratch_dir, "journals", f"author={r['author']}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, r["file_name"]), "w", encoding="utf-8", newline="") as f:
            f.write(r["body"])
        written[(r["author"], r["file_name"])] = r["body"]
    scanned = js.scan_journal_folder(spark, os.path.join(scratch_dir, "journals"))
    got = {(r.author, r.file_name): r.body for r in scanned.collect()}
    # The folder glob lists only names shaped like journals, in any case of '.md';
    # a zero-length file reads as no row, which is what a missing day means.
    expected = {k: v for k, v in written.items() if _glob_like(k[1]) and v != ""}
    assert got == expected
    from_files = js.journal_scan(scanned).collect()
    from_table = js.journal_scan(read_table(spark, odd, "journal_files")).collect()
    assert Counter((r.author, r.journal_date, r.body) for r in from_files) == Counter(
        (r.author, r.journal_date, r.body) for r in from_table
    )


def _glob_like(name: str) -> bool:
    import fnmatch

    return fnmatch.fnmatchcase(name, "???????? - ???.[mM][dD]")
