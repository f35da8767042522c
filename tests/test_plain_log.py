"""Timesheets of plain logs equal a line-by-line reading, however the log is sliced."""

import random

import pytest

from worklog.operators.plain_log import log_timesheet

import brute_log

# Made-up log lines: titles, lines that only look like titles, tokens and text between them.
TITLES = ["20240311 - Mon", "20240312 - Tue", "20240312 - Tue : late", "20240313 - WED", "20240314 - Thursday"]
ENTRY = ["# M0000012 - fix: now", "TSTime: 1.5", "TSProject: Alpha"]
OTHER = ["## M0000007 - call", "TSTime: 0", "TSTime: soon", "TSProject: Beta : x", "TSTime:", "text", "", " TSTime: 2"]


def random_log(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(rng.randrange(60)):
        kind = rng.random()
        if kind < 0.2:
            lines.append(rng.choice(TITLES))
        elif kind < 0.6:
            lines += ENTRY[:1] + [rng.choice(["text", ""])] * rng.randrange(6) + ENTRY[1:]
        else:
            lines.append(rng.choice(OTHER))
    return lines


@pytest.mark.parametrize("slice_lines", [1, 4, 10_000])
def test_equals_reading_line_by_line(spark, slice_lines):
    rng = random.Random(11)
    logs = {f"author{i}": random_log(rng) for i in range(12)}
    rows = [(author, n, line) for author, lines in logs.items() for n, line in enumerate(lines, 1)]
    frame = spark.createDataFrame(rows, "author string, line_no long, line string")
    got = {(r.author, r.title, r.project): (r.hours, r.headings) for r in log_timesheet(frame, slice_lines).collect()}
    assert got == brute_log.log_timesheet(logs)
    assert len(got) > 10


def test_empty_log(spark):
    frame = spark.createDataFrame([], "author string, line_no long, line string")
    assert log_timesheet(frame).collect() == []
