"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

An anchor's positives are the rows of its label with the highest inner products.  For
each positive, its hard negatives are the best rows of other labels whose score lies
between a share of the positive's score and that score.

Anchors form a spanning tree of short edges.  By the Cauchy-Schwarz inequality the
score of a candidate c at an anchor differs from its score at the parent by at most
(edge length) * |c|, so a score at the parent bounds those below it, and only
candidates whose bounds meet an anchor's window are scored again.  Each task walks
its own candidates down the tree and keeps short best lists; only these are
shuffled.  Anchors go out in blocks of a fixed size, each with one pass for the
positives and one for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklog.llm.vectors import NO_ID, NO_SCORE, BestLists, Vectors, products, usable, whole_rows
from worklog.session import run_folder

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

#: Anchors walked at once; what the tasks and the driver hold of them is bounded by this.
ANCHOR_BLOCK = 4096
#: Candidates and tree rows compared at once, so that their scores stay in the processor's cache.
CANDIDATES = 1024
TREE_ROWS = 256


class AnchorTree:
    """A spanning tree over anchors, in generations that double in size.

    Each anchor hangs from the nearest one of all earlier generations, so no path is
    longer than the logarithm of the number of anchors.
    """

    def __init__(self, anchors: Vectors):
        n = len(anchors)
        self.anchors = anchors
        self.parents = np.zeros(n, np.int64)
        self.edges = np.zeros(n)
        self.steps = [slice(0, 1)]
        squares = anchors.lengths**2
        start = 1
        while start < n:
            end = min(2 * start, n)
            for first in range(start, end, TREE_ROWS):
                rows = slice(first, min(first + TREE_ROWS, end))
                apart = squares[rows, None] + squares[None, :start] - 2.0 * products(anchors, anchors, rows, start)
                self.parents[rows] = apart.argmin(axis=1)
                self.edges[rows] = np.sqrt(np.maximum(apart.min(axis=1), 0))
                self.steps.append(rows)
            start = end

    def scores_within(
        self, candidates: Vectors, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Exact scores of all candidates that lie between ``low`` and ``high`` of an anchor.

        Yields tree rows, their scores, and which of these are exact and in the window.
        ``low`` and ``high`` are read when a step begins, so they may rise or fall in between.
        """
        n, m = len(self.anchors), len(candidates)
        # What is known of each score: equal where it was computed.
        floor = np.empty((n, m), np.float32 if self.anchors.longest * candidates.longest < 2**24 else np.float64)
        ceiling = np.empty_like(floor)
        least_ceiling = np.empty(n)
        most_floor = np.empty(n)
        lengths = candidates.lengths.astype(floor.dtype)
        shortest = float(candidates.lengths.min(initial=0.0))
        rounding = 1e-6 * self.anchors.longest * candidates.longest
        for rows in self.steps:
            lo, hi = low[rows].astype(floor.dtype), high[rows].astype(floor.dtype)
            parents, edges = self.parents[rows], self.edges[rows]
            if rows.start == 0:
                undecided = np.ones(1, bool)
            else:
                # True where no candidate can be told to lie outside the window: its bounds need no look.
                reach = edges * shortest + rounding
                undecided = (least_ceiling[parents] + reach >= lo) & (most_floor[parents] - reach <= hi)
            if undecided.all():
                scores = products(self.anchors, candidates, rows)
                floor[rows] = ceiling[rows] = scores
                inside = (scores >= lo[:, None]) & (scores <= hi[:, None])
            else:
                reach = edges[:, None].astype(floor.dtype) * lengths + floor.dtype.type(rounding)
                above, below = ceiling[parents] + reach, floor[parents] - reach
                open_pairs = (above >= lo[:, None]) & (below <= hi[:, None])
                scores = np.zeros((len(lo), m), floor.dtype)
                busy = open_pairs.mean(axis=1) > 0.05
                if busy.any():
                    dense = np.flatnonzero(busy)
                    scores[dense] = products(self.anchors, candidates, dense + rows.start)
                    open_pairs[dense] = True
                a, c = np.nonzero(open_pairs & ~busy[:, None])
                pairs = np.einsum("ij,ij->i", self.anchors.rows[a + rows.start], candidates.rows[c], dtype=np.float64)
                scores[a, c] = pairs
                floor[rows] = np.where(open_pairs, scores, below)
                ceiling[rows] = np.where(open_pairs, scores, above)
                inside = open_pairs & (scores >= lo[:, None]) & (scores <= hi[:, None])
            least_ceiling[rows] = ceiling[rows].min(axis=1)
            most_floor[rows] = floor[rows].max(axis=1)
            yield rows, scores, inside


def _labelled(batches: Iterable[pa.RecordBatch], scale: int, dimensions: int) -> Iterator[tuple[Vectors, np.ndarray]]:
    """Candidates of the batches with their labels, in pieces that fit the cache."""
    for batch in batches:
        places, rows = whole_rows(batch.column(2), scale, dimensions)
        ids, labels = (batch.column(i).to_numpy(zero_copy_only=False)[places] for i in (0, 1))
        for first in range(0, len(ids), CANDIDATES):
            piece = slice(first, first + CANDIDATES)
            yield Vectors(ids[piece], rows[piece]), labels[piece]


def _found(best: BestLists) -> pa.RecordBatch:
    keys, scores, ids = best.taken()
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(scores), pa.array(ids)], names=["key", "score", "id"])


def _best(found: DataFrame, size: int) -> DataFrame:
    """The best ``size`` of all tasks' lists, with their ``place`` from 1."""
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    dimensions: int = 64,
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """Hard negatives of every anchor and positive of ``vectors`` (vec_id, label, embedding).

    Scores are inner products of ``floor(scale * x)``.  Higher scores come first, ties
    by smaller vec_id.  A negative's score is at least ``least_percent`` per cent of the
    positive's and at most equal to it; a positive with a negative score has none.

    Rows take no part when their id, label or vector is null, when the vector has
    another length than ``dimensions``, or when a component is null or not finite.
    Rows that repeat an id count one by one as candidates, but never for an anchor of
    that id, which is taken once (the smallest label and vector).  An empty table gives
    an empty result, and other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    candidates = rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
    anchors = rows.where(is_anchor & usable("embedding", dimensions)).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("a"))
    anchors = anchors.select("vec_id", F.col("a.label").cast("long").alias("label"), "a.embedding")
    blocks = -(-anchors.count() // anchor_block)
    folder = run_folder(spark, "hard-negatives")
    for block in range(blocks):
        mine = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        places, whole = whole_rows(mine.column(2), scale, dimensions)
        if not len(places):
            continue
        ids, labels = (mine.column(i).to_numpy()[places] for i in (0, 1))
        tree = spark.sparkContext.broadcast((AnchorTree(Vectors(ids, whole)), labels))

        def find_positives(batches: Iterable[pa.RecordBatch], tree=tree) -> Iterator[pa.RecordBatch]:
            anchor_tree, anchor_labels = tree.value
            anchor_ids = anchor_tree.anchors.ids
            best = BestLists(len(anchor_ids), positives)
            no_limit = np.full(len(anchor_ids), np.inf)
            for piece, piece_labels in _labelled(batches, scale, dimensions):
                for at, scores, inside in anchor_tree.scores_within(piece, best.bars(), no_limit):
                    a, c = np.nonzero(inside & (anchor_labels[at, None] == piece_labels))
                    other = anchor_ids[at][a] != piece.ids[c]
                    a, c = a[other], c[other]
                    best.add(a + at.start, scores[a, c], piece.ids[c])
            yield _found(best)

        found = _best(candidates.mapInArrow(find_positives, "key long, score long, id long"), positives).toArrow()
        key, place = (found.column(name).to_numpy() for name in ("key", "place"))
        tops = np.full((len(ids), positives), NO_SCORE, np.int64)
        top_ids = np.full((len(ids), positives), NO_ID, np.int64)
        tops[key, place - 1] = found.column("score").to_numpy()
        top_ids[key, place - 1] = found.column("id").to_numpy()
        windows = spark.sparkContext.broadcast(tops)

        def find_negatives(batches: Iterable[pa.RecordBatch], tree=tree, windows=windows) -> Iterator[pa.RecordBatch]:
            anchor_tree, anchor_labels = tree.value
            high = windows.value
            # The least whole number that is not below the share; nothing fits a positive below zero.
            low = np.where(high > NO_SCORE, high - high * (100 - least_percent) // 100, -NO_SCORE)
            best = BestLists(high.size, negatives)
            for piece, piece_labels in _labelled(batches, scale, dimensions):
                bars = np.maximum(low, best.bars().reshape(high.shape))
                widest = np.where(bars <= high, bars, -NO_SCORE).min(axis=1)
                for at, scores, inside in anchor_tree.scores_within(piece, widest, high[:, 0]):
                    a, c = np.nonzero(inside & (anchor_labels[at, None] != piece_labels))
                    score, a = scores[a, c].astype(np.int64), a + at.start
                    for i in range(positives):
                        hit = (score >= bars[a, i]) & (score <= high[a, i])
                        best.add(a[hit] * positives + i, score[hit], piece.ids[c[hit]])
            yield _found(best)

        named = spark.createDataFrame(
            pa.table(
                {
                    "key": np.arange(tops.size),
                    "anchor_id": np.repeat(ids, positives),
                    "positive_id": top_ids.ravel(),
                    "positive_score": tops.ravel(),
                }
            )
        )
        hits = _best(candidates.mapInArrow(find_negatives, "key long, score long, id long"), negatives)
        # One row for each anchor and positive of the block.
        hits.join(F.broadcast(named), "key").select(
            "anchor_id",
            "positive_id",
            F.col("place").cast("int").alias("rank"),
            F.col("id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(folder)
        tree.unpersist()
        windows.unpersist()
    if not blocks:
        return spark.createDataFrame([], RESULT)
    spark.createDataFrame([], RESULT).write.mode("append").parquet(folder)
    return spark.read.schema(RESULT).parquet(folder)
