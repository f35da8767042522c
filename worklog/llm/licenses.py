"""Finds license notices in texts by set similarity with templates.

A template's words are a set.  Every run of as many words as the template has is a
text block; it matches when it holds at least ``threshold`` of the template's
distinct words.  Words are ordered by how often all documents use them, rarest
first.  A matching block lacks few of the template's words, so it must hold one of
its first ``n - ceil(threshold * n) + 1`` (the prefix); only blocks around such a
word are looked at.  A block's length is the template's by definition, and the
places of the prefix words bound where a match can start.  The overlap of each
remaining block is then counted exactly.

Short phrases use threshold 1, and their words must also stand in order.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklog.llm.documents import alnum_words, known_word_counts, read_table, with_text_columns


@dataclass(frozen=True)
class Template:
    """A notice; ``needed`` are words without which a block is another notice, however much it shares."""

    label: str
    text: str
    threshold: float = 0.8
    in_order: bool = False
    needed: str = ""


#: Names by which texts mention a license.
PHRASES = (
    Template("mit", "MIT License", 1.0, True),
    Template("apache", "Apache License", 1.0, True),
    Template("gpl", "General Public License", 1.0, True),
)

#: Opening sentences of common license notices.
NOTICES = (
    Template(
        "agpl", "GNU Affero General Public License as published by the Free Software Foundation", needed="Affero"
    ),
    Template(
        "apache-notice",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", 1.0),
    Template(
        "gpl-notice",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template(
        "mit-notice",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Distinct words that templates may hold together; they are sent to every task.
MOST_WORDS = 100_000

FIELDS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("match_labels", T.ArrayType(T.StringType())),
        T.StructField("match_starts", T.ArrayType(T.LongType())),
        T.StructField("match_ends", T.ArrayType(T.LongType())),
        T.StructField("match_scores", T.ArrayType(T.DoubleType())),
    ]
)


@dataclass(frozen=True)
class Prepared:
    """A template ready to be matched: its words in order, their set, its prefix and the overlap it asks for."""

    label: str
    words: list[bytes]
    distinct: frozenset[bytes]
    prefix: frozenset[bytes]
    least: int
    in_order: bool
    needed: frozenset[bytes]


def prepare(template: Template, uses: dict[bytes, int]) -> Prepared:
    words = alnum_words(template.text)
    rarest_first = sorted(set(words), key=lambda w: (uses[w], w))
    least = max(1, math.ceil(template.threshold * len(rarest_first) - 1e-9))
    prefix = frozenset(rarest_first[: len(rarest_first) - least + 1])
    needed = frozenset(alnum_words(template.needed))
    return Prepared(template.label, words, frozenset(words), prefix, least, template.in_order, needed)


def matches(words: list[bytes], places: dict[bytes, list[int]], template: Prepared) -> list[tuple[int, int, float]]:
    """Matching blocks as (start, end, share of the template's words).

    ``places`` holds where the prefix words of all templates stand.  Blocks that
    match and overlap are one finding: the best of them, the first among equals.
    Phrases in order are reported at every place.
    """
    size = min(len(template.words), len(words))
    near = sorted({at for w in template.prefix for at in places.get(w, ())})
    found: list[tuple[int, int, float]] = []
    i = 0
    while i < len(near):
        first = max(near[i] - size + 1, 0)
        last = near[i]
        while i + 1 < len(near) and near[i + 1] - size + 1 <= last + 1:
            i += 1
            last = near[i]
        i += 1
        last = min(last, len(words) - size)
        if first > last:
            continue
        held = Counter(w for w in words[first : first + size] if w in template.distinct)
        for start in range(first, last + 1):
            if start > first:
                gone, new = words[start - 1], words[start + size - 1]
                if gone in template.distinct:
                    held[gone] -= 1
                    if not held[gone]:
                        del held[gone]
                if new in template.distinct:
                    held[new] += 1
            if len(held) < template.least or not template.needed <= held.keys():
                continue
            if template.in_order:
                if words[start : start + size] == template.words:
                    found.append((start, start + size, 1.0))
                continue
            block = (start, start + size, len(held) / len(template.distinct))
            if not found or found[-1][1] <= start:
                found.append(block)
            elif block[2] > found[-1][2]:
                found[-1] = block
    return found


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """``docs`` with the license notices in each text.

    Adds ``n_words`` and, one entry for each finding, ``match_labels``,
    ``match_starts``, ``match_ends`` (words from 0, ends exclusive) and
    ``match_scores`` (share of the template's distinct words in the block).

    Null and empty texts have no words and no findings; repeated rows each keep
    their own result; an empty table gives an empty one.
    """
    vocabulary = frozenset(w for t in templates for w in alnum_words(t.text))
    if len(vocabulary) > MOST_WORDS:
        raise ValueError(f"the templates hold {len(vocabulary)} distinct words; {MOST_WORDS} are allowed")
    uses = known_word_counts(docs, vocabulary)
    prepared = [prepare(t, uses) for t in templates if alnum_words(t.text)]
    looked_up = frozenset(w for t in prepared for w in t.prefix)

    def start():
        def scan(text: str) -> tuple:
            words = alnum_words(text)
            if looked_up.isdisjoint(words):
                return len(words), [], [], [], []
            places: dict[bytes, list[int]] = {}
            for at, word in enumerate(words):
                if word in looked_up:
                    places.setdefault(word, []).append(at)
            found = [(t.label, *m) for t in prepared for m in matches(words, places, t)]
            return (len(words), *([m[i] for m in found] for i in range(4)))

        return scan

    return with_text_columns(docs, FIELDS, start)


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """License mentions and notices in every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    phrases, ``labels`` of phrases and notices; ``score`` is the best match's share
    of its template, 0 without any.
    """
    found = find_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    phrases = F.array(*(F.lit(t.label) for t in PHRASES))
    starts = F.expr("transform(filter(matched, m -> array_contains(phrases, m.label)), m -> m.start)")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        found.withColumn("phrases", phrases)
        .withColumn("matched", F.arrays_zip(F.col("match_labels").alias("label"), F.col("match_starts").alias("start")))
        .withColumn("base_starts", starts)
        .select(
            "doc_id",
            "n_words",
            F.size("base_starts").cast("long").alias("n_base"),
            F.array_min("base_starts").alias("first_word"),
            F.array_max("base_starts").alias("last_word"),
            joined(F.array_intersect("match_labels", "phrases")).alias("base_labels"),
            joined("match_labels").alias("labels"),
            F.coalesce(F.array_max("match_scores"), F.lit(0.0)).alias("score"),
        )
    )
