"""Ticket ids, subjects and tags against a pure-Python parser on random titles.

The titles are generated for the test from pieces such as ids with and without
'M', en dashes, tags with odd spacing and separators.
"""

from __future__ import annotations

import random

import regex

from worklog.operators import classify as cl

PIECES_ID = ["", "M", "#", "  #", "Ticket ", "0", "00"]
PIECES_SEP = [": ", " - ", " – ", "-", ":", " ", "  : "]
PIECES_TAGS = ["Web", "Web,Ops", "web, ops", "A,,B", "A,", "", " X ", "Données"]
PIECES_REST = [" - Fix it", " - a - b", "", "-x", " – y", " - trailing  "]


def random_title(rng: random.Random):
    if rng.random() < 0.05:
        return None
    number = str(rng.choice([0, 7, 42, 1234567, 12345678, rng.randrange(10**6)]))
    return rng.choice(PIECES_ID) + number + rng.choice(PIECES_SEP) + rng.choice(PIECES_TAGS) + rng.choice(PIECES_REST)


def python_parse(title):
    title = title or ""
    m = regex.match(r"^[^1-9]*+([0-9]+)", title.replace("–", "-"))
    digits = m.group(1) if m else ""
    ticket = "0000000" if digits == "" else (digits if len(digits) >= 7 else digits.rjust(7, "0"))
    s = regex.match(r"(?s)^[^1-9]*+[0-9]++ *[:-] *(.*)", title)
    subject = s.group(1) if s else ""
    head, dash, rest = subject.partition("-")
    rest = rest if dash else subject
    tags = head.split(",")
    if tags and tags[-1] == "":
        tags = tags[:-1]
    keys = [(i + 1, t, " - " + t + "-" + rest) for i, t in enumerate(tags)]
    return ticket, subject, keys


def test_random_titles_match_python_parser(spark):
    rng = random.Random(55)
    titles = [(i, random_title(rng)) for i in range(400)]
    df = spark.createDataFrame(titles, "title_id bigint, title string")
    parsed = cl.parse_ticket_titles(df)
    got = {r.title_id: (r.ticket_id, r.subject) for r in parsed.collect()}
    got_tags = {}
    for r in cl.subject_tags(parsed).collect():
        got_tags.setdefault(r.title_id, []).append((r.tag_pos, r.tag, r.search_key))
    for i, title in titles:
        ticket, subject, keys = python_parse(title)
        assert got[i] == (ticket, subject), title
        assert sorted(got_tags.get(i, [])) == keys, title
