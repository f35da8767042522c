"""Clustering of vectors around centroids of whole numbers.

Each round broadcasts a vantage-point tree over the centroids and assigns every vector
to its nearest one.  Tasks add up their vectors by cluster, so a round shuffles a few
numbers for each cluster and task, whatever share of the vectors one cluster holds.

A node of the tree splits its centroids by their distance to a vantage point.  A vector
opens the node with the lowest possible distance first and stops when no open node can
hold a centroid as near as the best one; a node that can only tie is opened, since a tie
goes to the smaller number.  Distances to centroids are exact whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.documents import materialized
from worklog.llm.vectors import Vectors, products, read_embeddings, usable, whole_rows

RESULT = (
    "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
)

LEAF_SIZE = 4
#: Vectors that search the tree together.
VECTORS_AT_ONCE = 4096
#: Share by which bounds are lowered, for rounding.
ROUNDING = 1e-9


class VantageTree:
    """Finds the nearest of some centroids, ties to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        #: For each node the centroids compared there, and its children as (node, nearest, farthest).
        self.members: list[Vectors] = []
        self.children: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        rows = self.centroids[numbers]
        self.children.append([])
        if len(numbers) <= LEAF_SIZE:
            self.members.append(Vectors(numbers, rows))
            return node
        # A point at the edge of the set tells the others apart best.
        vantage = np.argmax(((rows - rows.mean(axis=0)) ** 2).sum(axis=1))
        self.members.append(Vectors(numbers[vantage : vantage + 1], rows[vantage : vantage + 1]))
        rest = np.delete(numbers, vantage)
        distances = np.sqrt(((self.centroids[rest] - rows[vantage]) ** 2).sum(axis=1))
        order = np.argsort(distances, kind="stable")
        for half in np.array_split(order, 2):
            child = self._grow(np.sort(rest[half]))
            self.children[node].append((child, distances[half].min(), distances[half].max()))
        return node

    def nearest(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the centroid nearest to each vector."""
        n = len(vectors)
        squares = vectors.lengths**2
        slack = ROUNDING * (1 + vectors.longest + max(m.longest for m in self.members))
        lowest = np.full((n, len(self.members)), np.inf)
        lowest[:, 0] = 0
        best = np.full(n, np.inf)
        number = np.full(n, len(self.centroids))
        active = np.arange(n)
        while len(active):
            node = lowest[active].argmin(axis=1)
            bound = lowest[active, node]
            going = (bound < np.inf) & (bound <= np.sqrt(best[active]) + slack)
            active, node = active[going], node[going]
            for opened in np.unique(node):
                rows = active[node == opened]
                members = self.members[opened]
                apart = np.rint(squares[rows, None] + members.lengths**2 - 2.0 * products(vectors, members, rows))
                place = apart.argmin(axis=1)
                near, which = apart[np.arange(len(rows)), place], members.ids[place]
                better = (near < best[rows]) | ((near == best[rows]) & (which < number[rows]))
                best[rows[better]], number[rows[better]] = near[better], which[better]
                # An inner node holds one centroid, its vantage point.
                to_vantage = np.sqrt(apart[:, 0])
                for child, inner, outer in self.children[opened]:
                    gap = np.maximum(inner - to_vantage, to_vantage - outer) - slack
                    lowest[rows, child] = np.maximum(lowest[rows, opened], gap)
                lowest[rows, opened] = np.inf
        return number, best.astype(np.int64)


def _pieces(batches: Iterable[pa.RecordBatch], scale: int, dimensions: int) -> Iterator[tuple[pa.Array, Vectors]]:
    """The usable vectors of the batches with their ids, a few thousand at a time."""
    for batch in batches:
        places, whole = whole_rows(batch.column(1), scale, dimensions)
        ids = batch.column(0).take(pa.array(places))
        for first in range(0, len(places), VECTORS_AT_ONCE):
            rows = whole[first : first + VECTORS_AT_ONCE]
            yield ids.slice(first, VECTORS_AT_ONCE), Vectors(np.arange(len(rows)), rows)


def first_centroids(vectors: DataFrame, clusters: int, seed: int, scale: int, dimensions: int) -> np.ndarray:
    """The vectors whose ids have the smallest SHA-256 of ``seed:vec_id``, in that order."""
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.where(usable("embedding", dimensions)).select("vec_id", "embedding", chance.alias("chance"))
    drawn = drawn.orderBy(F.asc_nulls_last("chance"), "embedding").limit(clusters).toArrow()
    return whole_rows(drawn.column(1), scale, dimensions)[1]


def cluster(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    scale: int = 64,
    dimensions: int = 64,
) -> DataFrame:
    """The cluster of every vector (vec_id, embedding) after ``rounds`` rounds.

    Vectors are ``floor(scale * x)``.  A round assigns each vector to the centroid with
    the smallest squared distance (ties: smaller number) and moves every centroid that
    got vectors to the rounded-down mean of these.  With fewer vectors than ``clusters``
    each starts as a centroid.  ``centroid_sha256`` is taken of the centroid's components,
    joined by commas.

    Rows without a vector of ``dimensions`` finite components are left out.  Repeated rows
    and rows without an id count one by one.  An empty table gives an empty result, and
    other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding")
    centroids = first_centroids(vectors, clusters, seed, scale, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(VantageTree(centroids))

        def add_up(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tree = shared.value
            # The last place of a cluster's row counts its vectors.
            sums = np.zeros((len(tree.centroids), dimensions + 1), np.int64)
            for _, piece in _pieces(batches, scale, dimensions):
                number, _ = tree.nearest(piece)
                order = np.argsort(number, kind="stable")
                found, starts = np.unique(number[order], return_index=True)
                sums[found, :-1] += np.add.reduceat(piece.rows[order].astype(np.int64), starts, axis=0)
                sums[found, -1] += np.diff(np.append(starts, len(order)))
            got, place = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(got), pa.array(place), pa.array(sums[got, place])], names=["cluster", "place", "total"]
            )

        added = vectors.mapInArrow(add_up, "cluster long, place long, total long")
        totals = added.groupBy("cluster", "place").agg(F.sum("total").alias("total")).toArrow()
        sums = np.zeros((len(centroids), dimensions + 1), np.int64)
        sums[totals.column(0).to_numpy(), totals.column(1).to_numpy()] = totals.column(2).to_numpy()
        filled = sums[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = sums[filled, :-1] // sums[filled, -1:]
        shared.unpersist()

    shared = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, piece in _pieces(batches, scale, dimensions):
            number, distance = shared.value.nearest(piece)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(number, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    assigned = materialized(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    spread = {row["cluster"]: row["n"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    about = [
        (c, n, sum(spread.values()), hashlib.sha256(",".join(str(int(x)) for x in centroids[c]).encode()).hexdigest())
        for c, n in spread.items()
    ]
    # One row for each cluster.
    facts = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(*(c.split()[0] for c in RESULT.split(", ")))


def clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """The rows of ``embeddings`` in 16 clusters."""
    return cluster(read_embeddings(spark, root))
