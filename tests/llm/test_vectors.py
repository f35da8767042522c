"""Vector searches and clustering equal plain versions that compare everything."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from worklog.llm import centroids, metric_tree, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, Score string, branch int"
DIM = 4


def vectors(seed: int, n: int, clustered: bool = False) -> list[tuple]:
    """Vectors with many ties and equal ones, and rows that can't take part."""
    rng = random.Random(seed)
    middles = [[rng.uniform(-3, 3) for _ in range(DIM)] for _ in range(5)]
    rows = []
    for i in range(n):
        middle = rng.choice(middles) if clustered else [0] * DIM
        vector = [round(m + rng.gauss(0, 0.05 if clustered else 1), 2 if clustered else 1) for m in middle]
        rows.append((i, vector, rng.randrange(3), "x", 7))
    for i in range(0, n, 9):
        rows[i] = (i, rows[rng.randrange(n)][1], *rows[i][2:])
    odd = [None, [1.0], [], [1.0, None, 0.0, 0.0], [math.nan, 1.0, 1.0, 1.0], [math.inf] * DIM, [0.0] * DIM]
    rows += [(n + i, vector, 1, None, None) for i, vector in enumerate(odd)]
    rows.append((n + 50, [1.0, 2.0, 3.0, 4.0], None, "no label", 0))
    rng.shuffle(rows)
    return rows


def whole(rows: list[tuple], scale: int) -> dict[int, list[int]]:
    """The usable vectors as Python numbers, in single precision as the table holds them."""
    good = {}
    for i, vector, *_ in rows:
        if vector and len(vector) == DIM and all(x is not None and math.isfinite(x) for x in vector):
            good[i] = [math.floor(float(np.float32(x)) * scale) for x in vector]
    return good


def product(a: list[int], b: list[int]) -> int:
    return sum(x * y for x, y in zip(a, b, strict=True))


@pytest.mark.parametrize("clustered", [False, True])
def test_best_products(spark, monkeypatch, clustered):
    monkeypatch.setattr(metric_tree, "PAGE_SIZE", 8)
    monkeypatch.setattr(metric_tree, "BRANCHES", 12)
    rows = vectors(3, 400, clustered)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = metric_tree.best_products(frame, frame.where("vec_id % 5 = 0"), 6, 16, DIM, query_block=50).collect()
    good = whole(rows, 16)
    expected = set()
    for q in (i for i in good if i % 5 == 0):
        ranked = sorted((-product(good[q], good[c]), c) for c in good if c != q)[:6]
        expected |= {(q, r, c, -score) for r, (score, c) in enumerate(ranked, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_fewer_vectors_than_places(spark):
    frame = spark.createDataFrame([(1, [1.0] * 4, 1, "", 1), (2, [2.0] * 4, 1, "", 1)], SCHEMA)
    found = {tuple(r) for r in metric_tree.best_products(frame, frame, 20, 1, DIM).collect()}
    assert found == {(1, 1, 2, 8), (2, 1, 1, 8)}


@pytest.mark.parametrize("clustered", [False, True])
def test_hard_negatives(spark, monkeypatch, clustered):
    monkeypatch.setattr(negatives, "CANDIDATES", 32)
    monkeypatch.setattr(negatives, "TREE_ROWS", 8)
    rows = vectors(5, 300, clustered)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = negatives.hard_negatives(frame, F.col("vec_id") % 4 == 0, 3, 4, 80, 16, DIM, anchor_block=40).collect()
    labels = {r[0]: r[2] for r in rows}
    good = {i: v for i, v in whole(rows, 16).items() if labels[i] is not None}
    expected = set()
    for a in (i for i in good if i % 4 == 0):
        ranked = sorted((-product(good[a], good[c]), c) for c in good if c != a)
        for p_score, p in [(-s, c) for s, c in ranked if labels[c] == labels[a]][:3]:
            window = [(-s, c) for s, c in ranked if labels[c] != labels[a] and 80 * p_score <= -100 * s <= 100 * p_score]
            expected |= {(a, p, r, c, p_score, s) for r, (s, c) in enumerate(window[:4], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100


@pytest.mark.parametrize("clustered", [False, True])
def test_clusters(spark, clustered):
    rows = vectors(8, 500, clustered)
    rows.append(rows[0])
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = centroids.cluster(frame, clusters=11, rounds=3, seed=4, scale=16, dimensions=DIM).collect()
    good = [(i, whole([(i, v)], 16)[i]) for i, v, *_ in rows if whole([(i, v)], 16)]
    start = sorted(good, key=lambda r: hashlib.sha256(f"4:{r[0]}".encode()).hexdigest())[:11]
    middles = [v for _, v in start]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, m, strict=True)), c) for c, m in enumerate(middles))

    for _ in range(3):
        chosen = [[v for _, v in good if nearest(v)[1] == c] for c in range(11)]
        middles = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else m for vs, m in zip(chosen, middles, strict=True)]
    final = [(i, *nearest(v)) for i, v in good]
    expected = sorted(
        (i, c, d, sum(e for _, e, b in final if b == c), sum(e for _, e, _ in final),
         hashlib.sha256(",".join(map(str, middles[c])).encode()).hexdigest())
        for i, d, c in final
    )
    assert sorted(map(tuple, found)) == expected


def test_tables_without_vectors(spark):
    for rows in ([], [(1, None, 1, "", 1), (None, None, None, None, None)]):
        frame = spark.createDataFrame(rows, SCHEMA)
        assert metric_tree.best_products(frame, frame).collect() == []
        assert negatives.hard_negatives(frame, F.lit(True)).collect() == []
        assert centroids.cluster(frame).collect() == []
