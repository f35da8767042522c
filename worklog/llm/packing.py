"""Packs documents into training sequences of a fixed length.

Best fit, longest first: a piece of text goes to the fullest sequence that still has
room for it, unless the two conflict.  A sequence takes one document of a source and
one of a group of duplicates, so that no sequence repeats itself.  Open sequences are
ordered by the room left in them.  Each carries a bitmap of its sources and one of
its duplicate groups; the search starts at the tightest sequence with enough room and
goes on to the next until one is free of conflicts.

Documents are dealt to packing groups of a bounded size by a hash of their content,
so a large source or a large group of copies is spread over all of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.documents import read_table, row_key

SEQUENCE_WORDS = 1024
#: Characters of text in a packing group on average.
GROUP_CHARS = 16_000_000

SCHEMA = (
    "sequence_id string, doc_ids array<long>, first_words array<long>, piece_words array<long>, "
    "n_words long, texts array<string>"
)


WORD = re.compile(r"\S+")


@dataclass
class Sequence:
    sources: int = 0
    clusters: int = 0
    pieces: list[int] = field(default_factory=list)


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers.

    ``sources`` and ``clusters`` are bitmaps with the bit of each piece's source and
    duplicate group; a source of 0 conflicts with none.
    """
    sequences: list[Sequence] = []
    by_room: dict[int, list[Sequence]] = defaultdict(list)
    rooms = 0  # bit r is set when a sequence has room for r words
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = lengths[i]
        chosen = None
        larger = rooms >> need << need
        while larger and chosen is None:
            room = (larger & -larger).bit_length() - 1
            larger &= larger - 1
            for sequence in by_room[room]:
                if not (sequence.sources & sources[i] or sequence.clusters & clusters[i]):
                    chosen = sequence
                    break
        if chosen is None:
            room, chosen = capacity, Sequence()
            sequences.append(chosen)
        else:
            by_room[room].remove(chosen)
            if not by_room[room]:
                rooms &= ~(1 << room)
        chosen.pieces.append(i)
        chosen.sources |= sources[i]
        chosen.clusters |= clusters[i]
        if room > need:
            by_room[room - need].append(chosen)
            rooms |= 1 << room - need
    return [s.pieces for s in sequences]


def pieces_of(text: str, capacity: int) -> list[str]:
    """``text`` cut before every ``capacity``-th word; the pieces join to the text."""
    starts = [word.start() for i, word in enumerate(WORD.finditer(text)) if i and i % capacity == 0]
    return [text[a:b] for a, b in zip([0, *starts], [*starts, len(text)], strict=True)]


def _pack_group(capacity: int):
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("__doc_id", "ascending"), ("__key", "ascending")])
        ids, first, texts, lengths, sources, clusters = [], [], [], [], [], []
        source_bits: dict = {None: 0}
        cluster_bits: dict = {}
        rows = zip(*(table.column(c) for c in ("__doc_id", "__source", "__text")), strict=True)
        for doc_id, source, text in rows:
            words = (text.as_py() or "").split()
            if not words:
                continue
            of_source = source_bits.setdefault(source.as_py(), 1 << len(source_bits))
            same = xxhash.xxh3_128_digest(" ".join(words).lower().encode("utf-8", "replace"))
            of_cluster = cluster_bits.setdefault(same, 1 << len(cluster_bits))
            pieces = pieces_of(text.as_py(), capacity) if len(words) > capacity else [text.as_py()]
            for at, piece in zip(range(0, len(words), capacity), pieces, strict=True):
                ids.append(doc_id.as_py())
                first.append(at)
                texts.append(piece)
                lengths.append(min(capacity, len(words) - at))
                sources.append(of_source)
                clusters.append(of_cluster)
        packed = best_fit(lengths, sources, clusters, capacity)
        of = lambda values, kind: pa.array([[values[i] for i in pieces] for pieces in packed], pa.list_(kind))
        return pa.table(
            {
                "sequence_id": pa.array([f"{key[0].as_py()}-{i}" for i in range(len(packed))], pa.string()),
                "doc_ids": of(ids, pa.int64()),
                "first_words": of(first, pa.int64()),
                "piece_words": of(lengths, pa.int64()),
                "n_words": pa.array([sum(lengths[i] for i in pieces) for pieces in packed], pa.int64()),
                "texts": of(texts, pa.string()),
            }
        )

    return pack


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_WORDS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """Sequences of at most ``capacity`` words (separated by white space) that hold every word of ``docs``.

    Returns ``sequence_id`` and, in order, the pieces' ``doc_ids``, ``first_words``
    (place in the document), ``piece_words`` and ``texts``, with ``n_words`` of the
    whole.  Longer documents are cut into pieces of ``capacity`` words, which join
    to exactly their text.  Texts that
    agree in all words but for case are duplicates of each other.  Rows without a
    source conflict with none over it.  Null and empty texts are in no sequence;
    repeated rows are packed as often as they occur, in different sequences; an empty
    table gives no sequences.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, -(-size // group_chars))
    dealt = docs.select(
        F.pmod(F.xxhash64(row_key()), F.lit(groups)).alias("group"),
        row_key().alias("__key"),
        F.col("doc_id").alias("__doc_id"),
        F.col("source").alias("__source"),
        F.col("text").alias("__text"),
    )
    return dealt.groupBy("group").applyInArrow(_pack_group(capacity), SCHEMA)


def packed_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 1,024 words."""
    return pack_documents(read_table(spark, root, "documents").select("doc_id", "source", "text"))
