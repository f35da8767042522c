"""Removes runs of lines that occur in several places of a corpus.

Every shortest run of two lines or more with ``RUN_CHARS`` characters is looked up by
its digest.  Neighbouring runs overlap, so those found grow together to the whole
repeated passage, whatever stands around it.  The texts of runs with equal digests are
compared byte by byte, and all occurrences but the first are removed.

Shorter runs are chunks of consecutive lines.  Where a chunk ends is decided by a
rolling hash over the hashes of the last lines, so that such lines go only where the
cuts around them agree, and everyday pairs of very short lines mostly stay.

Long lines are cut at the ends of sentences first, as many texts keep a paragraph on
one line.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.documents import materialized, read_table

#: Lines longer than this many characters are cut at the ends of sentences.
LONG_LINE = 160
#: Characters, without the white space around lines, from which on every repeated run of lines is found.
RUN_CHARS = 60
#: Factor of the rolling hash.
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Texts are joined up to about this many characters, so that a few array steps serve many of them.
CHARS_AT_ONCE = 1 << 17

#: By code point, what ``str.strip`` removes; the last entry stands for all higher ones.
BLANK = np.array([chr(c).isspace() for c in range(0x3002)])
NEWLINE, SPACE = 10, 32

#: What ends a line behind its last word, or the blank behind a sentence.
LINE_END = re.compile(r" *\n| ?")


def _line_ends(chars: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where the lines of joined texts end, line breaks included."""
    ends = np.sort(np.concatenate([np.flatnonzero(chars == NEWLINE) + 1, text_ends]))
    ends = ends[np.diff(ends, prepend=0) > 0]
    starts = np.concatenate([[0], ends[:-1]])
    marks = (chars == ord(".")) | (chars == ord("!")) | (chars == ord("?"))
    blanks = np.flatnonzero((chars[1:] == SPACE) & marks[:-1]) + 1
    line = np.searchsorted(ends, blanks, "right")
    inside = (ends[line] - starts[line] > LONG_LINE) & (blanks > starts[line])
    return np.sort(np.concatenate([ends, blanks[inside] + 1]))


def _chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def lines_of(text: str) -> list[str]:
    """The lines of a text with their ends, so that they join to the text."""
    ends = _line_ends(_chars(text), np.array([len(text)])).tolist()
    return [text[start:end] for start, end in pairwise([0, *ends])]


def _chunks(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first line of each chunk and the one behind it, by the hash of each line and the number of its text.

    A chunk ends where the rolling hash is smaller than one line earlier and one line later.
    So chunks have two lines or more without counting from the last end, which would
    carry a shift along.
    """
    same = text[1:] == text[:-1]
    rolling = hashes.copy()
    # Each line weighs with the one before it.
    rolling[1:] += np.where(same, hashes[:-1], 0) * MIX
    rolling ^= rolling >> np.uint64(32)
    ends = np.append(~same, True)
    low = (rolling[:-3] > rolling[1:-2]) & (rolling[1:-2] < rolling[2:-1]) & (text[:-3] == text[3:])
    ends[1:-2] |= low
    behind = np.flatnonzero(ends) + 1
    return np.concatenate([[0], behind[:-1]]), behind


def _shortest_runs(sizes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last lines of the runs of two lines or more with ``RUN_CHARS`` characters that hold no shorter one at an end.

    They are the shortest run from each line on and the shortest one up to each line.
    Together they cover every longer run, without reaching beyond it.
    """
    n, line = len(sizes), np.arange(len(sizes))
    before = np.concatenate([[0], np.cumsum(sizes)])
    last = np.maximum(np.searchsorted(before, before[:-1] + RUN_CHARS) - 1, line + 1)
    first = np.minimum(np.searchsorted(before, before[1:] - RUN_CHARS, "right") - 1, line - 1)
    onward, upward = last < n, first >= 0
    first = np.concatenate([line[onward], first[upward]])
    last = np.concatenate([last[onward], line[upward]])
    inside = text[first] == text[last]
    both = np.sort(last[inside] * n + first[inside])
    last, first = np.divmod(both[np.diff(both, prepend=-1) > 0], max(n, 1))
    return first, last


def _runs_of_joined(texts: list[str]) -> list[np.ndarray]:
    """What ``runs_of_texts`` returns, computed on all texts as one string."""
    joined_text = "".join(texts)
    chars, text_ends = _chars(joined_text), np.cumsum([len(t) for t in texts])
    ends = _line_ends(chars, text_ends)
    starts = np.concatenate([[0], ends[:-1]])
    text = np.searchsorted(text_ends, ends)

    solid = np.flatnonzero(~BLANK.take(chars, mode="clip"))
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    solid = np.append(solid, 0)
    left, right = solid[a], np.where(b > a, solid[b - 1] + 1, solid[a])
    sizes = right - left
    lines = map(joined_text.__getitem__, map(slice, left.tolist(), right.tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, lines), np.uint64, len(ends))

    filled = np.flatnonzero(sizes)
    first, last = (filled[i] for i in _shortest_runs(sizes[filled], text[filled]))
    chunk, behind = _chunks(hashes, text)
    n_filled, n_chars = (np.concatenate([[0], np.cumsum(x)]) for x in (sizes > 0, sizes))
    short = (n_filled[behind] - n_filled[chunk] < 2) | (n_chars[behind] - n_chars[chunk] < RUN_CHARS)
    short &= behind - chunk >= 2
    first, last = np.concatenate([first, chunk[short]]), np.concatenate([last, behind[short] - 1])

    text, start = text[first], starts[first]
    kept = np.append(np.flatnonzero((chars != NEWLINE) & (chars != SPACE)), -1)
    end = np.maximum(kept[np.searchsorted(kept[:-1], ends[last]) - 1] + 1, start)
    runs = list(map(joined_text.__getitem__, map(slice, start.tolist(), end.tolist())))
    digest = np.fromiter(map(xxhash.xxh3_64_intdigest, runs), np.uint64, len(runs))

    order = np.lexsort([start, digest, text])
    text, start, end, digest = text[order], start[order], end[order], digest[order]
    again = (text[1:] == text[:-1]) & (digest[1:] == digest[:-1]) & (start[1:] < end[:-1])
    for i in np.flatnonzero(again).tolist():
        again[i] = runs[order[i]] == runs[order[i + 1]]
    opens = np.flatnonzero(np.append(True, ~again)[: len(runs)])
    closes = np.flatnonzero(np.append(~again, True)[: len(runs)])
    offset = (text_ends - [len(t) for t in texts])[text[opens]]
    return [text[opens], start[opens] - offset, end[opens] - offset, end[closes] - offset, digest[opens].view(np.int64)]


def runs_of_texts(texts: list[str]) -> list[np.ndarray]:
    """Number of the text, start, end, stop and digest of the runs of lines to look up; places count characters.

    Equal runs that overlap, as where one line is repeated many times, are one stretch:
    it has the place of its first run and reaches to ``stop``.  So it stays or goes as a
    whole.
    """
    found, first, chars = [[np.zeros(0, np.int64)] * 5], 0, 0
    for i, text in enumerate(texts, 1):
        chars += len(text)
        if chars and (chars >= CHARS_AT_ONCE or i == len(texts)):
            row, *places = _runs_of_joined(texts[first:i])
            found.append([row + first, *places])
            first, chars = i, 0
    return [np.concatenate(column) for column in zip(*found, strict=True)]


def runs_of(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, stop, digest) of the runs of one text."""
    return list(zip(*(column.tolist() for column in runs_of_texts([text])[1:]), strict=True))


def _run_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, *places, digest = runs_of_texts([text or "" for text in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(row)), *(pa.array(p.astype(np.int32)) for p in places), pa.array(digest)],
            names=["key", "start", "end", "stop", "digest"],
        )


def _spans(batch: pa.RecordBatch, *fields: str) -> Iterator[list[tuple]]:
    """The given fields of each row's ``spans``; none where these are null."""
    spans = batch.column("spans")
    flat = spans.flatten()
    rows = list(zip(*(flat.field(f).to_pylist() for f in fields), strict=True))
    at = 0
    for n in pc.fill_null(pc.list_value_length(spans), 0).to_pylist():
        yield rows[at : at + n]
        at += n


def _texts_of_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest and the text of each run in ``spans``."""
    for batch in batches:
        texts = batch.column("row").field("text").to_pylist()
        spans = _spans(batch, "start", "end", "digest")
        found: dict[int, str] = {}
        others = set()
        for text, of_row in zip(texts, spans, strict=True):
            for start, end, digest in of_row:
                run = text[start:end]
                if found.setdefault(digest, run) != run:
                    others.add((digest, run))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*found, *(digest for digest, _ in others)], pa.int64()),
                pa.array([*found.values(), *(run for _, run in others)], pa.string()),
            ],
            names=["digest", "run"],
        )


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` (in order) with those that overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_out(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without ``spans`` (in order), each up to the end of its last line; what follows keeps its indentation."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:start])
        at = LINE_END.match(text, end).end()
    return "".join([*kept, text[at:]])


def _without_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("row").field("text").to_pylist()
        spans = [joined(of_row) for of_row in _spans(batch, "start", "end")]
        kept = [cut_out(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(kept, pa.string()), pa.array([len(s) for s in spans], pa.int64())],
            names=["row", "kept", "n_removed"],
        )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """(row, kept, n_removed): each row of ``docs``, its text without repeated runs of lines, and how many went.

    The first occurrence stays: that in the document with the smallest ``doc_id`` (rows
    without one come last), then at the smallest place.  Rows with the same id and text
    are one document and lose the same runs.  Should two different runs share a digest,
    the comparison finds them and both stay everywhere.  Null texts stay null, and texts of one
    line stay as they are; an empty table stays empty.
    """
    # There is a row for nearly every line, so rows are short and shuffled once: the hash in the
    # key only tells apart rows that share an id or have none.
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    runs = docs.select(key, "text")
    kind = runs.schema["key"].dataType.simpleString()
    runs = runs.mapInArrow(_run_rows, f"key {kind}, start int, end int, stop int, digest long")
    by_place = Window.partitionBy("digest").orderBy(F.col("key.doc_id").asc_nulls_last(), "key.text_hash", "start")
    place = F.struct("key", "start", "end")
    later = runs.withColumn("first", F.first(place).over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    later = materialized(later.where(place != F.col("first")), "line-repeats")

    # Both joins with ``keyed`` take all of it, so that Spark shuffles the texts once.
    keyed = docs.select(key, F.struct("*").alias("row"))
    spans = later.select("digest", F.explode(F.array(place, "first")).alias("place")).select("place.*", "digest")
    spans = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end", "digest")).alias("spans"))
    texts = keyed.join(spans, "key").mapInArrow(_texts_of_runs, "digest long, run string")
    equal = texts.distinct().groupBy("digest").count().where("count = 1").select("digest")

    later = later.join(equal, "digest").groupBy("key")
    later = later.agg(F.sort_array(F.collect_set(F.struct("start", F.col("stop").alias("end")))).alias("spans"))
    return keyed.join(later, "key", "left").mapInArrow(
        _without_spans, f"row {keyed.schema['row'].dataType.simpleString()}, kept string, n_removed long"
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts; documents of which no word is left go."""
    found = remove_repeated_lines(docs).where(~((F.col("n_removed") > 0) & (F.trim("kept") == "")))
    return found.select(F.col("row").withField("text", F.col("kept")).alias("row")).select("row.*")


def line_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after removing repeated runs of lines, and how many runs it lost."""
    found = remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_removed", F.col("kept").alias("text"))
