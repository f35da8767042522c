"""Duplicate removal and packing against plain Python versions over small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from text_tables import SCHEMA, documents, sentence

from worklog.llm import line_dedup, packing, simhash, suffix_dedup


def strings(text):
    data = (text or "").encode()
    return [(i, data[i : i + 50]) for i in range(len(data) - 49)]


def without_shared(rows):
    """What is left of every text, in bytes, with the number of removed runs."""
    last = (1 << 63) - 1
    first: dict[bytes, int] = {}
    for doc_id, text, *_ in rows:
        for _, s in strings(text):
            first[s] = min(first.get(s, last), last if doc_id is None else doc_id)
    out = Counter()
    for doc_id, text, *_ in rows:
        gone = set()
        for i, s in strings(text):
            if first[s] < (last if doc_id is None else doc_id):
                gone |= set(range(i, i + 50))
        data = (text or "").encode()
        runs = sum(i - 1 not in gone for i in gone)
        out[doc_id, len(data), len(gone), runs, bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("small", [False, True])
def test_shared_strings_match_plain_search(spark, monkeypatch, small):
    if small:  # many lots, pieces and buckets
        monkeypatch.setattr(suffix_dedup, "BUCKET_CHARS", 3_000)
        monkeypatch.setattr(suffix_dedup, "DIGEST_CHARS", 5_000)
    rng = random.Random(11)
    rows = documents(3, 50)
    runs = ["ab" * 100, "a" * 130, "\x00" * 70, sentence(rng, 30)]
    rows += [(900 + i, "".join(rng.choice(runs) for _ in range(3)), None, None, None) for i in range(12)]
    rows += [(None, runs[3], None, None, None), (None, runs[3] + "x", None, None, None), (3, runs[3] + " again", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("crc", F.lit("clash")).repartition(5)
    got = suffix_dedup.remove_shared_strings(docs)
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in got.collect()) == without_shared(rows)


@pytest.mark.parametrize("most", [4, 1_000])
def test_a_common_start_is_dealt_to_several_buckets(monkeypatch, most):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", most)
    rng = np.random.default_rng(5)
    starts = np.sort(np.where(rng.random(50_000) < 0.4, 77, rng.integers(0, 1 << 60, 50_000)).astype(np.uint64))
    anchors = rng.integers(0, 1 << 60, len(starts)).astype(np.uint64)
    bounds, shares = suffix_dedup.ranges_of(starts[::10], 40)
    assert shares.sum() == 40 and len(shares) == len(bounds) + 1
    buckets = suffix_dedup.bucket_of(starts, anchors, bounds, shares)
    assert np.bincount(buckets, minlength=40).max() < 4 * len(starts) / 40
    # The same suffix start and anchor always meet.
    assert (buckets == suffix_dedup.bucket_of(starts, anchors.copy(), bounds, shares)).all()


def test_long_texts_are_cut_into_pieces_that_hold_each_string_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(suffix_dedup, "BATCH_BYTES", 100)
    text = "".join(random.Random(1).choice("abcdef") for _ in range(777))
    batch = pa.RecordBatch.from_pydict({"id": [1], "crc": [2], "text": [text]})
    found = [(at + i, p[i : i + 50]) for lot in suffix_dedup.pieces_of([batch]) for _, _, at, p in lot for i in range(len(p) - 49)]
    assert found == strings(text)


def plain_fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """(id, fingerprint) pairs to the smallest id within reach."""
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i][1] ^ prints[j][1]).count("1") <= 2:
                parent[root(i)] = root(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(prints):
        least[root(i)].append(doc_id)
    return [min(least[root(i)]) for i in range(len(prints))]


def test_near_duplicates_match_all_pairs(spark):
    rows = documents(13, 80)
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    expected = Counter((d, p, c) for (d, p), c in zip(prints, plain_components(prints), strict=True))
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", F.lit("clash")))
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in got.collect()) == expected
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, _, c in expected})


def test_a_row_with_an_id_outlives_its_copy_without_one(spark):
    text = sentence(random.Random(3), 40)
    docs = spark.createDataFrame([(None, text, None, None, 0), (7, text, None, None, 0), (9, text, None, None, 0)], SCHEMA)
    assert [r["doc_id"] for r in simhash.without_near_duplicates(docs).collect()] == [7]


@pytest.mark.parametrize(("radius", "slice_size"), [(2, 2_000), (2, 3), (3, 5), (0, 10)])
def test_links_connect_what_all_pairs_connect(spark, radius, slice_size):
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        for _ in range(6):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), radius, slice_size)
    found = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    groups = lambda pairs: {frozenset(x) for x in pairs.values()}
    got, expected, parent = defaultdict(set), defaultdict(set), {v: v for v in signed}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in signed:
        got[found.get(a, a)].add(a)
        for b in signed:
            if bin((a ^ b) % (1 << 64)).count("1") <= radius:
                parent[root(a)] = root(b)
    for v in signed:
        expected[root(v)].add(v)
    assert groups(got) == groups(expected)


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "a long, b long")
    assert {r["component"] for r in simhash.components(links).collect()} == {0}


def without_repeated_runs(rows):
    """The text of every row after removing each run of lines that stands in an earlier place, in order of ids and places."""
    seen, out = {}, {}
    for doc_id, text, *_ in sorted(set(rows)):
        lines = line_dedup.lines_of(text or "")
        places = [sum(map(len, lines[:i])) for i in range(len(lines) + 1)]
        runs = {(start, end) for start, end, *_ in line_dedup.runs_of(text or "")}
        for i in range(len(lines)):
            for j in range(i + 2, len(lines) + 1):
                sizes = [len(line.strip()) for line in lines[i:j]]
                if sizes[0] and sizes[-1] and sum(sizes) >= 60:
                    runs.add((places[i], places[i] + len(text[places[i] : places[j]].rstrip("\n "))))
        spans, stretch = [], {}
        for a, b in sorted(runs):
            start, stop = stretch.get(text[a:b], (a, a))
            start = start if a < stop else a  # equal runs that overlap are one stretch
            stretch[text[a:b]] = (start, b)
            if seen.setdefault(text[a:b], (doc_id, start)) != (doc_id, start):
                spans.append((a, b))
        spans = line_dedup.joined(spans)
        out[doc_id] = (line_dedup.cut_out(text, spans) if spans else text, len(spans))
    return Counter((r[0], *out[r[0]]) for r in rows)


def test_repeated_lines_stay_once(spark):
    rng = random.Random(21)
    passage = [sentence(rng, 9) for _ in range(30)]
    rows = [
        (i, "\n".join([*(sentence(rng, 9) for _ in range(i + 1)), *passage, sentence(rng, 9)]), "", "", 0)
        for i in range(6)
    ]
    rows += [(50, "", "", "", 0), (52, "one line", "", "", 0), rows[2]]
    again = [passage[0]] * 4 + passage[3:5]
    rows += [(60 + i, "\n".join([*again, sentence(rng, 9), *again[i:]]), "", "", 0) for i in range(3)]
    rows += [(100 + r[0], r[1] or "", "", "", 0) for r in documents(4, 50)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("kept", F.lit("clash")).repartition(3)
    got = line_dedup.remove_repeated_lines(docs).select("row.doc_id", "kept", "n_removed")
    assert Counter(map(tuple, got.collect())) == without_repeated_runs(rows)
    for r in got.where("doc_id BETWEEN 1 AND 5").collect():
        assert sum(line in r["kept"] for line in passage) <= 8


def test_short_passages_go_whole_from_any_surroundings(spark):
    rng = random.Random(31)
    rows, passages, left = [], [], {}
    for i in range(40):
        words = rng.randint(50, 90)
        n = rng.randint(3, 7)
        passages.append([sentence(rng, words // n + (k < words % n)) for k in range(n)])
        for copy in range(2):
            # Indentation, as in code and lists, stays with its line.
            indent = lambda: " " * rng.randint(0, 8)
            around = [
                "".join(indent() + sentence(rng, rng.randint(5, 20)) + "\n" for _ in range(rng.randint(0, 9))) for _ in range(2)
            ]
            rows.append((2 * i + copy, around[0] + "\n".join(passages[i]) + "\n" + around[1], "", "", 0))
            left[2 * i + copy] = "".join(around)
    kept = {r["row"]["doc_id"]: r["kept"] for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i in range(len(passages)):
        assert kept[2 * i] == rows[2 * i][1]
        assert kept[2 * i + 1] == left[2 * i + 1]


def test_null_texts_stay_null(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (None, None, None, None, None)], SCHEMA)
    assert [r["text"] for r in line_dedup.without_repeated_lines(docs).collect()] == [None, None]


def test_whole_copies_vanish_and_columns_stay(spark):
    text = "\n".join(sentence(random.Random(2), 12) for _ in range(6))
    docs = spark.createDataFrame([(i, text, "en", "s", 1) for i in range(5)], SCHEMA)
    kept = line_dedup.without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert [(r["doc_id"], r["text"]) for r in kept.collect()] == [(0, text)]


def test_lines_join_to_their_text():
    for _, text, *_ in documents(8):
        assert "".join(line_dedup.lines_of(text or "")) == (text or "")


def runs_line_by_line(text):
    """(start, end) of every run to look up, found by trying all runs of lines."""
    lines = line_dedup.lines_of(text)
    places = [sum(map(len, lines[:i])) for i in range(len(lines) + 1)]
    sizes = [len(line.strip()) for line in lines]
    filled = [i for i, size in enumerate(sizes) if size]
    enough = {
        (a, b) for a in range(len(filled)) for b in range(a + 1, len(filled)) if sum(sizes[i] for i in filled[a : b + 1]) >= 60
    }
    shortest = {(a, b) for a, b in enough if (a, b - 1) not in enough or (a + 1, b) not in enough}
    runs = {(filled[a], filled[b] + 1) for a, b in shortest}

    hashes = [0, *(xxhash.xxh64_intdigest(line.strip()) for line in lines)]
    rolling = [(before * 0x9E3779B97F4A7C15 + own) % (1 << 64) for before, own in zip(hashes, hashes[1:], strict=False)]
    rolling = [value ^ value >> 32 for value in rolling]
    ends = [i for i in range(2, len(lines) - 1) if rolling[i - 2] > rolling[i - 1] < rolling[i]]
    for first, end in zip([0, *ends], [*ends, len(lines)], strict=True):
        of_chunk = [size for size in sizes[first:end] if size]
        if end - first >= 2 and (len(of_chunk) < 2 or sum(of_chunk) < 60):
            runs.add((first, end))
    return {(places[a], places[a] + len(text[places[a] : places[b]].rstrip("\n "))) for a, b in runs}


def test_runs_of_many_texts_are_those_of_each(monkeypatch):
    rng = random.Random(41)
    parts = ["\n", "\n\n", " ", "\t", "\u3000", "b. ", "é? ", "\U0001f600", "z" * 170 + "! "]
    # Numbered, so that no run occurs twice in a text.
    piece = lambda i: rng.choice([*parts, f"line {i}\n", f"{i} " + "y" * rng.randint(1, 70) + "\n"])
    texts = ["".join(f"{i}{piece(i)}" for i in range(rng.randint(0, 25))) for _ in range(300)]
    for at_once in (1, 500, 1 << 17):
        monkeypatch.setattr(line_dedup, "CHARS_AT_ONCE", at_once)
        got = defaultdict(set)
        for row, start, end, stop, digest in zip(*(c.tolist() for c in line_dedup.runs_of_texts(texts)), strict=True):
            assert stop == end
            assert digest % (1 << 64) == xxhash.xxh3_64_intdigest(texts[row][start:end])
            got[row].add((start, end))
        assert [got[i] for i in range(len(texts))] == [runs_line_by_line(text) for text in texts]


def test_packing_holds_every_word_once_and_keeps_its_rules(spark):
    rows = documents(17, 80) + [(500, " ".join(map(str, range(350))), None, "s1", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("group", F.lit("clash"))
    found = packing.pack_documents(docs, capacity=100, group_chars=8_000).collect()
    words = defaultdict(list)
    text_of = {r[0]: r for r in rows}
    for r in found:
        assert r["n_words"] == sum(r["piece_words"]) <= 100
        sources = [text_of[d][3] for d in r["doc_ids"] if text_of[d][3] is not None]
        assert len(sources) == len(set(sources))
        same = [" ".join((text_of[d][1] or "").split()).lower() for d in r["doc_ids"]]
        assert len(same) == len(set(same))
        for d, first, n, text in zip(r["doc_ids"], r["first_words"], r["piece_words"], r["texts"], strict=True):
            assert len(text.split()) == n
            words[d].append((first, text.split()))
    for d, text, *_ in rows:
        times = sum(r[0] == d for r in rows)
        pieces = [w for _, piece in sorted(words[d]) for w in piece]
        assert Counter(pieces) == Counter({w: n * times for w, n in Counter((text or "").split()).items()})


def test_pieces_of_long_texts_join_to_the_text(spark):
    rng = random.Random(5)
    # Made-up layout: indentation, tables, blank lines and every kind of white space that separates words.
    gaps = [" ", "  ", "\n", "\n\n    ", "\t|\t", "\r\n", "\u00a0", "\u3000", "\x1c", "\x85"]
    texts = ["".join(rng.choice(gaps) + str(i) for i in range(n)) + end for n, end in ((95, "\n"), (100, " \n"), (301, ""))]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    pieces = defaultdict(list)
    for r in packing.pack_documents(docs, capacity=50).collect():
        for d, first, n, text in zip(r["doc_ids"], r["first_words"], r["piece_words"], r["texts"], strict=True):
            assert len(text.split()) == n <= 50
            pieces[d].append((first, text))
    assert ["".join(t for _, t in sorted(pieces[i])) for i in range(3)] == texts


def test_a_piece_goes_to_the_tightest_sequence_without_conflict():
    # Sequences with room for 4, 3 and 2 words; the tightest one holds the last piece's source already.
    lengths, sources, clusters = [8, 7, 6, 2], [2, 4, 8, 2], [1, 2, 4, 8]
    assert packing.best_fit(lengths, sources, clusters, 10) == [[0], [1, 3], [2]]


@pytest.mark.parametrize("job", ["strings", "near", "lines", "pack"])
def test_empty_tables_give_empty_results(spark, job):
    docs = spark.createDataFrame([], SCHEMA)
    found = {
        "strings": suffix_dedup.remove_shared_strings,
        "near": simhash.without_near_duplicates,
        "lines": line_dedup.without_repeated_lines,
        "pack": packing.pack_documents,
    }[job](docs)
    assert found.count() == 0
