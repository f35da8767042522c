"""Small pure-Python versions of some jobs, written independently, for comparison."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import duckdb

from worklog.sources.tables import table_path


def rows(root: str, table: str, cols: str):
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{table_path(root, table)}')").fetchall()


def flatten_tasks(root: str):
    out = []
    for path, author, xml in set(rows(root, "task_files", "path, author, xml")):
        try:
            doc = ET.fromstring(xml)
        except ET.ParseError:
            continue
        ordinal = 0
        for group in doc.findall("task"):
            for t in group.findall("task"):
                ordinal += 1
                d = t.find("description")
                desc = None if d is None else "".join(d.itertext())
                out.append((path, author, ordinal, t.get("id"), t.get("subject"), t.get("duedate"),
                            t.get("completiondate"), desc))
    return out


def agenda_by_author(tasks, date_iso_next: str):
    per = {}
    for path, author, ordinal, tid, subj, due, comp, desc in tasks:
        if (comp or "") != "":
            continue
        if not (due or "") < date_iso_next:
            continue
        per.setdefault(author, []).append(((due or ""), (subj or ""), (tid or ""), ordinal, path, desc))
    out = {}
    for author, items in per.items():
        items.sort()
        out[author] = "".join((d or "").strip("\r\n") + "\r\n\n" for *_, d in items)
    return out


def source_by_author(root: str, exclude: str):
    best = {}
    for author, fn, body in set(rows(root, "journal_files", "author, file_name, body")):
        if not re.fullmatch(r".{8} - .{3}\.[mM][dD]", fn, re.S) or exclude in fn:
            continue
        if author not in best or fn > best[author][0]:
            best[author] = (fn, body)
    return best


def roll_body(body: str, title: str, agenda: str) -> str:
    body = re.sub(r"TSTime: [0-9.]*", "TSTime: 0", body).replace("* [X] break", "* [ ] break")
    lf = body.find("\n")
    body = title + "\n" + (body[lf + 1:] if lf >= 0 else "")
    offsets, pos = [], 0
    for line in body.split("\n"):
        offsets.append((pos, line))
        pos += len(line) + 1
    start = next((i for i, (_, l) in enumerate(offsets) if "# Recurring" in l), None)
    end = None
    if start is not None:
        end = next((i for i, (_, l) in enumerate(offsets) if i > start and "# Monitoring" in l), None)
    if start is None or end is None:
        return body + agenda
    e_off, e_line = offsets[end]
    return body[: offsets[start][0]] + "# Recurring\r\n" + agenda + "# Monitoring\n" + body[e_off + len(e_line) + 1:]
