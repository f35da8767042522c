"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits: a bit is set when it is set in more than half of the
hashes of the text's word shingles.  Texts link when their fingerprints differ in
few bits; documents connected by links, directly or through others, are one group.

* Equal fingerprints are one node, so copies never meet each other.
* For a distance of up to ``r`` bits the fingerprint is cut into ``r + 2`` bands.
  Linked fingerprints agree in two bands at least, so candidates are gathered by
  every pair of bands.  A large gathering is cut into slices, and pairs of slices
  are compared in tasks of bounded size.
* A gathering is compared bit-sliced: for each bit one integer holds that bit of all
  fingerprints.  Distances to all of them are counted at once by carry-save adders,
  and the count ends early when every distance exceeds the radius.
* A gathering returns a spanning forest of its links, not all pairs, and the forests
  are joined by contracting stars, with every round written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklog.llm.documents import materialized, read_table, with_text_columns

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Fingerprints that one slice of a gathering holds on average.
SLICE = 2_000

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    last = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a : b - 1], SEED) for a, b in zip(starts, last, strict=False)), np.uint64, len(last)
    )
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with ``fingerprint``; null and empty texts have 0."""
    fields = T.StructType([T.StructField("fingerprint", T.LongType())])
    return with_text_columns(docs, fields, lambda: lambda text: (fingerprint(text, shingle_words),))


def bit_planes(values: list[int]) -> list[int]:
    """For each bit one integer, whose i-th bit is that bit of ``values[i]``."""
    array = np.array(values, dtype=np.int64).view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(array, axis=1, bitorder="little").T
    return [int.from_bytes(np.packbits(row, bitorder="little").tobytes(), "little") for row in bits]


def within(value: int, planes: list[int], everyone: int, radius: int) -> int:
    """A bit for each fingerprint in ``planes`` that differs from ``value`` in ``radius`` bits or fewer.

    The counters start so high that a distance beyond the radius overflows them.
    """
    width = (radius + 1).bit_length()
    start = (1 << width) - 1 - radius
    counters = [everyone if start >> i & 1 else 0 for i in range(width)]
    beyond = 0
    for bit, plane in enumerate(planes):
        carry = plane ^ everyone if value >> bit & 1 else plane
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
            if not carry:
                break
        beyond |= carry
        if beyond == everyone:
            return 0
    return everyone & ~beyond


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``radius``, at most one for each fingerprint."""
    parent = list(range(len(values)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    planes, everyone = bit_planes(values), (1 << len(values)) - 1
    for i, value in enumerate(values):
        near = within(value, planes, everyone, radius) >> (i + 1) << (i + 1)
        while near:
            j = (near & -near).bit_length() - 1
            near &= near - 1
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                links.append((value, values[j]))
    return links


def _compare(radius: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for values in batch.column(0).to_pylist() for link in spanning_links(values, radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return run


def fingerprint_links(fingerprints: DataFrame, radius: int, slice_size: int = SLICE) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``radius`` bits."""
    n = radius + 2
    cuts = [BITS * i // n for i in range(n + 1)]
    band = [f"(shiftrightunsigned(fingerprint, {a}) & {(1 << b - a) - 1}L)" for a, b in zip(cuts, cuts[1:])]
    keys = [f"struct({i} AS pair, {band[x]} AS x, {band[y]} AS y)" for i, (x, y) in enumerate(combinations(range(n), 2))]
    keyed = fingerprints.select("fingerprint", F.explode(F.expr(f"array({', '.join(keys)})")).alias("k"))
    keyed = keyed.select("fingerprint", "k.*")
    sizes = keyed.groupBy("pair", "x", "y").count().where("count > 1")
    sizes = sizes.withColumn("slices", F.ceil(F.col("count") / slice_size).cast("int")).drop("count")
    # A fingerprint of slice s meets all slices: it is sent to each pair of slices that s is part of.
    own = F.expr("int(pmod(xxhash64(fingerprint), slices))")
    met = F.expr("transform(sequence(0, slices - 1), other -> struct(least(own, other) AS i, greatest(own, other) AS j))")
    groups = (
        keyed.join(sizes, ["pair", "x", "y"])
        .withColumn("own", own)
        .withColumn("met", F.explode(met))
        .groupBy("pair", "x", "y", "met")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("values"))
        .where("size(values) > 1")
        .select("values")
    )
    return groups.mapInArrow(_compare(radius), "a long, b long").where("a != b").distinct()


def components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, component): every node of ``links`` (a, b) with the smallest node it is connected to.

    Each round links the larger neighbours of a node to its smallest one, then the
    smaller ones, until nothing changes.  Groups are reduced by partial aggregation
    and joins, which adaptive execution splits where a node has very many links.
    """
    links = materialized(links.select("a", "b"), job)
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = materialized(larger.where("a != b").distinct(), job)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialized(
            smaller.unionAll(least.select("a", F.col("m").alias("b"))).where("a != b").distinct(), job
        )
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = new


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, id_column: str = "doc_id"
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id in the row's group, its own included.  Null
    and empty texts have fingerprint 0 and are linked like any other; repeated rows
    each keep a row; rows without an id are linked too, and a group in which no row
    has one has a null ``component_id``.
    """
    prints = with_fingerprints(docs.select(id_column, "text"), shingle_words)
    prints = materialized(prints.select(id_column, "fingerprint"), "simhash")
    distinct = materialized(prints.groupBy("fingerprint").agg(F.min(id_column).alias("least")), "simhash")
    nodes = components(fingerprint_links(distinct.select("fingerprint"), max_distance), "simhash")
    labelled = distinct.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    named = labelled.join(groups, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select(id_column, "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``, the first written among equals.

    Rows without a ``doc_id`` come after all others.
    """
    unnamed = F.col("doc_id").isNull().alias("unnamed")
    numbered = docs.select(F.struct(unnamed, "doc_id", F.monotonically_increasing_id().alias("row")).alias("id"), F.struct("*").alias("row"), "text")
    numbered = materialized(numbered, "simhash-rows")
    groups = near_duplicates(numbered, shingle_words, max_distance, "id")
    extra = groups.where("id != component_id").select("id")
    return numbered.join(extra, "id", "left_anti").select("row.*")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
