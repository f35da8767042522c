"""Journal tokens and time entries against a small pure-Python parser on random journals.

The journal bodies are generated for the test: random mixes of ticket headings,
time and project lines, prose, CRLF and LF line ends, indentation and odd hours.
"""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from worklog.operators import journal_text as jt

HEADING = re.compile(r"^#+ M[0-9]{7} - ")
HOURS = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
HOUR_TEXTS = ["1.5", "2", "0", "0.0", "00", "1:30", "2h", "?", "-1", "1e1", ".5", "1,5", " 3 ", "", "4.25"]


def random_line(rng: random.Random) -> str:
    kind = rng.randrange(9)
    digits = f"{rng.randrange(10**7):07d}"
    if kind == 0:
        return "#" * rng.randint(1, 3) + f" M{digits} - Fix {rng.choice(['a', 'b: c', 'd:e:f'])}"
    if kind == 1:
        return f"TSTime:{rng.choice(['', ' '])}{rng.choice(HOUR_TEXTS)}"
    if kind == 2:
        return f"TSProject: {rng.choice(['Web', 'web', 'Ops ', 'R&D', 'a:b'])}"
    if kind == 3:
        return " # M" + digits + " - indented"
    if kind == 4:
        return "tstime: 1"
    if kind == 5:
        return "# 0000001 - no M"
    if kind == 6:
        return "TSTime:"
    return rng.choice(["prose", "", "* [X] break", "# Recurring", "TSProjectX"])


def random_block(rng: random.Random) -> list[str]:
    """A heading, time and project block, sometimes with prose between or a part swapped."""
    digits = f"{rng.randrange(10**7):07d}"
    block = [
        "#" * rng.randint(1, 3) + f" M{digits} - Task {rng.choice(['x', 'y: z'])}",
        f"TSTime: {rng.choice(HOUR_TEXTS)}",
        f"TSProject: {rng.choice(['Web', 'web', 'Ops ', 'R&D'])}",
    ]
    if rng.random() < 0.3:
        block.insert(rng.randint(1, 3), rng.choice(["prose", "", "[link](x)"]))
    if rng.random() < 0.15:
        block[1], block[2] = block[2], block[1]
    return block


def random_body(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(rng.randint(0, 8)):
        lines.extend(random_block(rng) if rng.random() < 0.6 else [random_line(rng)])
    return lines


def python_entries(body: str):
    lines = body.replace("\r", "").split("\n")
    tokens = []
    for line in lines:
        if HEADING.match(line):
            kind, text = "heading", re.sub(r"^#+ ", "", line, count=1)
        elif re.match(r"^TSTime:.", line, re.S):
            kind, text = "time", line
        elif re.match(r"^TSProject:.", line, re.S):
            kind, text = "project", line
        else:
            continue
        parts = text.split(":")
        key = parts[0].strip(" ")
        value = parts[1].strip(" ") if len(parts) > 1 else ""
        tokens.append((kind, key, value))
    out = []
    for i, (kind, key, _) in enumerate(tokens):
        if kind != "heading" or i + 2 >= len(tokens):
            continue
        t, p = tokens[i + 1], tokens[i + 2]
        if t[0] != "time" or p[0] != "project" or t[2] == "0":
            continue
        m = HOURS.match(t[2])
        try:
            hours = Decimal(m.group(0)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) if m else Decimal(0)
        except InvalidOperation:
            hours = Decimal(0)
        out.append((i + 1, key, hours, p[2]))
    return out


def test_random_journals_match_python_parser(spark):
    rng = random.Random(20240313)
    rows, expected = [], []
    for n in range(300):
        eol = rng.choice(["\n", "\r\n"])
        body = eol.join(random_body(rng)) + rng.choice(["", eol])
        day = dt.date(2024, 1, 1) + dt.timedelta(days=n)
        rows.append(("ana", day, body))
        expected += [("ana", day, *e) for e in python_entries(body)]
    df = spark.createDataFrame(rows, "author string, journal_date date, body string")
    got = [(r.author, r.journal_date, r.seq, r.heading, r.hours, r.project) for r in jt.time_entries(df).collect()]
    assert sorted(got) == sorted(expected)
    assert len(expected) > 300
