"""Removes byte strings that a document shares with an earlier one.

Every string of ``STRING`` bytes that also stands in a document with a smaller id is
to go, wherever it starts.  A suffix array would find them, but a row for every byte
is many times the corpus.  Two facts make the sorting small:

* Among the short runs of ``ANCHOR`` bytes in a string one comes first in a fixed
  pseudo-random order.  Equal strings have equal anchors at equal places, so it is
  enough to sort the suffixes that start at anchors, and neighbouring strings with
  the same anchor travel together as one stretch of text (a record).
* A stretch that several documents of a batch hold is decided there: it goes from all
  but the first of them, and only the first is sent on.

First, anchors alone are counted, by a short digest: only the parts of texts around
anchors that several documents hold go on to be sorted (their zones).

Records are range-partitioned by the bytes that their suffix starts with; a sample of
suffixes, bounded whatever the corpus, gives the splitters.  A range that is too large for
one bucket, as where very many suffixes start with the same bytes, is dealt to several by
the whole anchor.  Equal strings have equal anchors and so share a bucket, which is why no
match crosses the boundary between two.  A bucket sorts its records
and then the strings in them by multikey sorting, eight bytes at a time, where only
rows that still tie are sorted further; equal strings are neighbours then.

Places and lengths count UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.documents import read_table

STRING = 50
ANCHOR = 24
#: A string has as many places for its anchor; a record spans as many strings at most.
PLACES = STRING - ANCHOR + 1
LONGEST = STRING + PLACES - 1
#: A record: its text filled up with zeros, then its length and the place of its anchor.
WIDTH = 80
#: Bytes of text that a task works on at a time, and characters of text for each bucket of records and of digests.
BATCH_BYTES = 4_000_000
BUCKET_CHARS = 8_000_000
DIGEST_CHARS = 16_000_000
#: Bytes of a digest that travel.  A bucket's size is bounded, so few anchors in it agree by
#: chance, and those that do are told apart when records are sorted.
DIGEST = 4
#: Ranges of suffixes at most, and suffixes in the sample for each.
MAX_RANGES = 10_000
SAMPLES_PER_RANGE = 200

#: Documents without an id come after all others.
NO_ID = (1 << 63) - 1

#: A span travels as one number: its start in the upper half, its end in the lower one.
SPANS = "id long, crc long, span long"


def words_at(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The eight bytes at each place as one number, first byte highest, so that numbers sort as the bytes do."""
    return sliding_window_view(data, 8)[places].view(">u8")[:, 0].astype(np.uint64)


def multikey_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``rows`` (bytes, a multiple of 8 wide) and a number for each place in it: equal rows share it."""
    keys = rows.view(">u8")
    column = keys[:, 0].astype(np.uint64)
    order = np.argsort(column, kind="stable")
    group = np.zeros(len(rows), np.int64)
    group[1:] = np.cumsum(column[order[1:]] != column[order[:-1]])
    for i in range(1, keys.shape[1]):
        tied = np.flatnonzero(np.bincount(group)[group] > 1)
        if not len(tied):
            break
        column = keys[order[tied], i].astype(np.uint64)
        finer = np.lexsort((column, group[tied]))
        order[tied] = order[tied][finer]
        new = np.zeros(len(rows), np.int64)
        new[1:] = group[1:] != group[:-1]
        column, of = column[finer], group[tied]
        new[tied[1:]] |= (column[1:] != column[:-1]) & (of[1:] == of[:-1])
        group = np.cumsum(new)
    return order, group


def later_than_first(order: np.ndarray, group: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row whether an equal one stands in a document with a smaller id."""
    later = np.zeros(len(order), bool)
    if len(order):
        of = docs[order]
        first = np.minimum.reduceat(of, np.flatnonzero(np.diff(group, prepend=-1)))
        later[order] = of > first[group]
    return later


def merged(refs: np.ndarray) -> np.ndarray:
    """Spans (rows: document, checksum, start, end) joined where they touch."""
    refs = refs[:, np.lexsort((refs[2], refs[1], refs[0]))]
    if not refs.shape[1]:
        return refs
    new = np.ones(refs.shape[1], bool)
    new[1:] = (refs[0, 1:] != refs[0, :-1]) | (refs[1, 1:] != refs[1, :-1]) | (refs[2, 1:] > refs[3, :-1])
    first = np.flatnonzero(new)
    return np.stack([refs[0, first], refs[1, first], refs[2, first], np.maximum.reduceat(refs[3], first)])


def digests(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """A number for the ``ANCHOR`` bytes at each place."""
    value = np.zeros(len(anchors), np.uint64)
    for step in range(0, ANCHOR, 8):
        value = (value ^ words_at(data, anchors + step)) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(31)
    return value


def anchored(pieces: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor in pieces (document, checksum, place, bytes).

    Returns the pieces' bytes in a row, where in them each run starts and has its
    anchor, and the run's span as document, checksum, start and end.
    """
    data = np.frombuffer(b"".join(p[3] for p in pieces) + bytes(WIDTH), np.uint8)
    n = len(data) - WIDTH
    ends = np.cumsum([len(p[3]) for p in pieces])
    usable = np.ones(n, bool)
    for (_, _, _, text), end in zip(pieces, ends, strict=True):
        usable[end - min(STRING - 1, len(text)) : end] = False
    starts = np.flatnonzero(usable)
    if not len(starts):
        return data, starts, starts, np.zeros((4, 0), np.int64)

    value = data[: n + ANCHOR].astype(np.uint64)
    for step in (1, 2, 4):
        value[:-step] |= value[step:] << np.uint64(8 * step)
    mixed = np.zeros(n, np.uint64)
    for step in range(0, ANCHOR, 8):
        mixed ^= value[step : n + step]
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
    del value
    # The order in the upper half, the place in the lower one: the smallest number is the first of equal anchors.
    least = mixed
    least &= np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(n, dtype=np.uint64)
    width = 1
    while width < PLACES:
        step = min(width, PLACES - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)

    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (anchors[1:] != anchors[:-1])
    run = np.flatnonzero(new)
    lengths = np.diff(run, append=len(starts)) + STRING - 1
    first = starts[run]
    piece = np.searchsorted(ends, first, side="right")
    told = np.array([(p[0], p[1], p[2] + len(p[3]) - end) for p, end in zip(pieces, ends, strict=True)], np.int64)[piece]
    start = told[:, 2] + first
    return data, first, anchors[run], np.stack([told[:, 0], told[:, 1], start, start + lengths])


def records_of(pieces: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The records of pieces: their bytes, their spans and how their suffixes start."""
    data, first, anchors, refs = anchored(pieces)
    lengths = refs[3] - refs[2]
    rows = sliding_window_view(data, WIDTH)[first]
    rows[np.arange(WIDTH) >= lengths[:, None]] = 0
    rows[:, LONGEST] = lengths
    rows[:, LONGEST + 1] = anchors - first
    return rows, refs, words_at(data, anchors)


def pieces_of(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Texts, or their ``zones`` where given, in lots of about ``BATCH_BYTES``.

    Longer ones come in overlapping pieces that hold each string once.
    """
    lot, size = [], 0
    for batch in batches:
        zones = batch.column("zones") if "zones" in batch.schema.names else [None] * batch.num_rows
        for number, crc, text, parts in zip(*(batch.column(c) for c in ("id", "crc", "text")), zones, strict=True):
            data = (text.as_py() or "").encode("utf-8", "replace")
            parts = [(0, len(data))] if parts is None else joined(map(start_and_end, parts.as_py()))
            for start, end in parts:
                for at in range(start, end - STRING + 1, BATCH_BYTES):
                    lot.append((number.as_py(), crc.as_py(), at, data[at : min(at + BATCH_BYTES + STRING - 1, end)]))
                    size += len(lot[-1][3])
                    if size >= BATCH_BYTES:
                        yield lot
                        lot, size = [], 0
    if lot:
        yield lot


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _suffix_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lot in pieces_of(batches):
        yield pa.RecordBatch.from_arrays([pa.array(records_of(lot)[2].view(np.int64))], names=["start"])


def splitters(keyed: DataFrame, chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts that cut the suffixes of all documents into ranges, and how many buckets each range has.

    There is one range more than starts.  Both come from a sample of at most
    ``MAX_RANGES * SAMPLES_PER_RANGE`` suffixes.
    """
    buckets = -(-chars // BUCKET_CHARS)
    if buckets < 2:
        return np.zeros(0, np.uint64), np.ones(1, np.int64)
    wanted = min(buckets, MAX_RANGES) * SAMPLES_PER_RANGE
    # Of more documents than needed, so that a few long ones don't stand for all.
    sampled = keyed.select("id", "crc", "text").sample(min(1.0, 4 * wanted * PLACES / chars), seed=3)
    starts = sampled.mapInArrow(_suffix_starts, "start long").orderBy(F.rand(3)).limit(wanted).toPandas()["start"]
    return ranges_of(np.sort(starts.to_numpy(np.int64).view(np.uint64)), buckets)


def ranges_of(sample: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Cuts a sorted sample into ranges and shares ``buckets`` out among them by their weight."""
    if not len(sample):
        return sample, np.array([buckets])
    ranges = min(buckets, MAX_RANGES)
    # A start that weighs as much as several ranges is found several times.
    bounds, weights = np.unique(sample[len(sample) * np.arange(1, ranges) // ranges], return_counts=True)
    return bounds, np.concatenate([[1], weights]) * -(-buckets // ranges)


def bucket_of(starts: np.ndarray, anchors: np.ndarray, bounds: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """The bucket of each record by how its suffix starts and, within a range, by the digest of its anchor."""
    ranges = np.searchsorted(bounds, starts, side="right")
    first = np.cumsum(shares) - shares
    return first[ranges] + (anchors % shares[ranges].astype(np.uint64)).astype(np.int64)


def _packed(values: np.ndarray) -> bytes:
    return pa.Codec("zstd", 6).compress(np.ascontiguousarray(values).tobytes(), asbytes=True)


def _unpacked(packed: list[bytes], sizes: list[int], width: int) -> np.ndarray:
    codec = pa.Codec("zstd")
    parts = [codec.decompress(p, n * width, asbytes=True) for p, n in zip(packed, sizes, strict=True)]
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, width)


def _packed_refs(refs: np.ndarray) -> bytes:
    """Differences between neighbours, which are mostly small numbers, with lengths for ends."""
    return _packed(np.diff(np.stack([*refs[:3], refs[3] - refs[2]]), axis=1, prepend=0))


def _unpacked_refs(packed: list[bytes], sizes: list[int]) -> np.ndarray:
    codec = pa.Codec("zstd")
    parts = [np.zeros((4, 0), np.int64)]
    for p, n in zip(packed, sizes, strict=True):
        refs = np.cumsum(np.frombuffer(codec.decompress(p, n * 32, asbytes=True), np.int64).reshape(4, n), axis=1)
        refs[3] += refs[2]
        parts.append(refs)
    return np.concatenate(parts, axis=1)


SENT = "bucket long, n long, content binary, refs binary"


def _dealt(bucket: np.ndarray, content: np.ndarray, refs: np.ndarray, decided: np.ndarray, buckets: int) -> pa.RecordBatch:
    """A row for each bucket with what falls into it, and one without content for spans that are decided."""
    out = []
    if decided.shape[1]:
        out.append((int(decided[0, 0] % buckets), decided.shape[1], None, _packed_refs(decided)))
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if a < b:
            out.append((i, int(b - a), _packed(content[order[a:b]]), _packed_refs(refs[:, order[a:b]])))
    columns = zip(*out, strict=True) if out else [[]] * 4
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    arrays = [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", "n", "content", "refs"])


def _received(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Content, its spans, and the decided spans of a bucket."""
    decided, sent = table.filter(table["content"].is_null()), table.filter(table["content"].is_valid())
    sizes = sent["n"].to_pylist()
    return (
        _unpacked(sent["content"].to_pylist(), sizes, width),
        _unpacked_refs(sent["refs"].to_pylist(), sizes),
        _unpacked_refs(decided["refs"].to_pylist(), decided["n"].to_pylist()),
    )


def _spans_table(spans: np.ndarray) -> pa.Table:
    return pa.table({"id": spans[0], "crc": spans[1], "span": spans[2] << 32 | spans[3]})


def start_and_end(span: int) -> tuple[int, int]:
    return span >> 32, span & 0xFFFFFFFF


def in_several_documents(values: np.ndarray, docs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` stand in more than one document, and one row of each of these.

    A row that is ``known`` tells so for its value.
    """
    order = np.argsort(values, kind="stable")
    several, one = np.zeros(len(values), bool), np.zeros(len(values), bool)
    if len(values):
        starts = np.flatnonzero(np.concatenate([[True], np.diff(values[order]) != 0]))
        group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(values)))
        of = docs[order]
        found = np.minimum.reduceat(of, starts) < np.maximum.reduceat(of, starts)
        found |= np.logical_or.reduceat(known[order], starts)
        several[order] = found[group]
        one[order[starts[found]]] = True
    return several, one


def _send_digests(buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in pieces_of(batches):
            data, _, anchors, refs = anchored(lot)
            values = digests(data, anchors)
            several, one = in_several_documents(values, refs[0], np.zeros(len(values), bool))
            sent = np.flatnonzero(~several | one)
            short = (values[sent] // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :DIGEST]
            # One row stands for what several documents of the lot hold; a negative checksum marks it.
            told = refs[:, sent]
            told[1, one[sent]] = -1
            bucket = (values[sent] % np.uint64(buckets)).astype(np.int64)
            yield _dealt(bucket, short, told, merged(refs[:, several]), buckets)

    return run


def _compare_digests(table: pa.Table) -> pa.Table:
    short, refs, decided = _received(table, DIGEST)
    values = np.zeros((len(short), 8), np.uint8)
    values[:, :DIGEST] = short
    several, _ = in_several_documents(values.view(np.uint64)[:, 0], refs[0], refs[1] < 0)
    several &= refs[1] >= 0
    return _spans_table(merged(np.concatenate([decided, refs[:, several]], axis=1)))


def anchors_of(rows: np.ndarray) -> np.ndarray:
    """Digests of the anchors of records."""
    return digests(rows.reshape(-1), np.arange(len(rows)) * WIDTH + rows[:, LONGEST + 1])


def _send_records(bounds: np.ndarray, shares: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lot in pieces_of(batches):
            rows, refs, starts = records_of(lot)
            later = later_than_first(*multikey_sort(rows), refs[0])
            sent = rows[~later]
            bucket = bucket_of(starts[~later], anchors_of(sent), bounds, shares)
            yield _dealt(bucket, sent, refs[:, ~later], merged(refs[:, later]), int(shares.sum()))

    return run


def spans_in_bucket(rows: np.ndarray, refs: np.ndarray) -> np.ndarray:
    """Spans of the strings in ``rows`` that stand in a document with a smaller id."""
    order, group = multikey_sort(rows)
    later = later_than_first(order, group, refs[0])
    distinct = np.zeros(len(rows), bool)
    distinct[order[np.flatnonzero(np.diff(group, prepend=-1))]] = True
    found = [refs[:, later]]
    values = anchors_of(rows)
    met, counts = np.unique(values[distinct], return_counts=True)
    left = np.flatnonzero(~later & np.isin(values, met[counts > 1]))
    # Equal strings have equal anchors: lots of whole anchors are compared by themselves.
    starts = words_at(rows.reshape(-1), left * WIDTH + rows[left, LONGEST + 1])
    left = left[np.argsort(starts, kind="stable")]
    starts = np.sort(starts)
    at = 0
    while at < len(left):
        end = int(np.searchsorted(starts, starts[min(at + 50_000, len(left)) - 1], side="right"))
        of = left[at:end]
        at = end
        strings = rows[of, LONGEST].astype(np.int64) - STRING + 1
        row = np.repeat(of, strings)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        text = np.zeros((len(row), -(-STRING // 8) * 8), np.uint8)
        text[:, :STRING] = sliding_window_view(rows.reshape(-1), STRING)[row * WIDTH + offset]
        again = later_than_first(*multikey_sort(text), refs[0, row])
        row, start = row[again], (refs[2, row] + offset)[again]
        found.append(merged(np.stack([refs[0, row], refs[1, row], start, start + STRING])))
    return merged(np.concatenate(found, axis=1))


def _compare_records(table: pa.Table) -> pa.Table:
    rows, refs, decided = _received(table, WIDTH)
    return _spans_table(merged(np.concatenate([decided, spans_in_bucket(rows, refs)], axis=1)))


def _by_document(spans: DataFrame, name: str) -> DataFrame:
    return spans.groupBy("id", "crc").agg(F.sort_array(F.collect_list("span")).alias(name))


def shared_spans(keyed: DataFrame) -> DataFrame:
    """(id, crc, spans): for each text of ``keyed`` (id, crc, text) the spans to remove, in order; they may overlap."""
    chars = keyed.agg(F.sum(F.length("text"))).first()[0] or 0
    counted = keyed.select("id", "crc", "text").mapInArrow(_send_digests(max(1, -(-chars // DIGEST_CHARS))), SENT)
    zones = _by_document(counted.groupBy("bucket").applyInArrow(_compare_digests, SPANS), "zones")
    sent = keyed.join(zones, ["id", "crc"]).mapInArrow(_send_records(*splitters(keyed, chars)), SENT)
    return _by_document(sent.groupBy("bucket").applyInArrow(_compare_records, SPANS), "spans")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = (text.as_py() or "").encode("utf-8", "replace")
            runs = joined(map(start_and_end, spans.as_py() or ()))
            kept, at = [], 0
            for start, end in runs:
                kept.append(data[at:start])
                at = end
            out.append((len(data), sum(b - a for a, b in runs), len(runs), b"".join([*kept, data[at:]])))
        columns = zip(*out, strict=True) if out else [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_shared_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` holds the bytes that no string of 50 bytes covers that also starts in a
    document with a smaller id; ``n_spans`` counts the removed runs.  Strings are judged
    on the texts as given.  Null texts count as empty; rows without an id come after all
    others; repeated rows with one id do not remove each other; an empty table stays empty.
    """
    keyed = docs.select(
        "doc_id",
        "text",
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("crc"),
    )
    joined = keyed.join(shared_spans(keyed), ["id", "crc"], "left")
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document stand in earlier ones, and a checksum of the rest."""
    found = remove_shared_strings(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
