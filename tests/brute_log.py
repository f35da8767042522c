"""The timesheet of plain logs, line by line in Python."""

import re
from collections import defaultdict
from decimal import Decimal

HEADING = re.compile(r"#+ M[0-9]{7} - ")
KEPT = re.compile(r"#+ M[0-9]{7} - |TSTime:.|TSProject:.|[0-9]{8} - [A-Za-z]{3}", re.S)
TITLE = re.compile(r"[0-9]{8} - [A-Za-z][a-z]{2}")
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def field(line: str, i: int) -> str:
    parts = line.split(":")
    return parts[i].strip(" ") if i < len(parts) else ""


def log_timesheet(logs: dict[str, list[str]]) -> dict[tuple[str, str, str], tuple[Decimal, str]]:
    """{(author, title, project): (hours, headings)} of {author: lines}."""
    days = defaultdict(lambda: [Decimal(0), []])
    for author, lines in logs.items():
        kept = [line for line in lines if KEPT.match(line)]
        title = None
        for line, time, project in zip(kept, [*kept[1:], ""], [*kept[2:], "", ""]):
            if TITLE.fullmatch(field(line, 0)):
                title = field(line, 0)
            entry = HEADING.match(line) and time.startswith("TSTime:") and project.startswith("TSProject:")
            if title is None or not entry or field(time, 1) == "0":
                continue
            number = NUMBER.match(field(time, 1))
            day = days[author, title, field(project, 1)]
            day[0] += Decimal(number[0]) if number else 0
            day[1].append(field(line[line.index(" ") + 1 :], 0))
    return {key: (hours, ", ".join(headings)) for key, (hours, headings) in days.items()}
