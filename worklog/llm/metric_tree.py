"""Exact search for the highest inner products with a paged metric tree.

The tree is a table.  Its root is a bounded sample of the vectors; every vector hangs
from the nearest of these.  Vectors of one branch are packed into pages in the order of
their distance to it.  A page stores its centre, its covering radius, its distance to
the branch and, for each entry, the distance to the centre.

For a query q and any vector x in a ball around p, x.q <= p.q + |q| * |x - p|.  With the
stored distances this rules out pages without computing the product with their centre,
entries without computing theirs, and ranks the rest: each query opens its most
promising page first and stops at the first page that can't reach its list.  Queries
that open the same page do so in one matrix product.

Queries are broadcast in blocks of a fixed size.  Each task searches the pages it reads
and returns one short list for each query, so what is shuffled does not depend on how
many vectors were compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.documents import materialized
from worklog.llm.vectors import BestLists, Vectors, products, read_embeddings, usable, whole_rows
from worklog.session import run_folder

RESULT = "query_id long, rank int, vec_id long, score long"
PLACED = "vec_id long, branch int, distance float, vector binary"
PAGES = "branch int, distance double, radius double, centre binary, ids binary, to_centre binary, vectors binary"

#: Vectors in the root, about; the sample is bounded, every vector is indexed.
BRANCHES = 512
PAGE_SIZE = 512
#: Vectors that one partition of the tree holds, about.
PARTITION_SIZE = 262_144
QUERY_BLOCK = 16_384
#: Queries that open a page together, so that their scores stay in the processor's cache.
QUERIES_AT_ONCE = 512
#: Pages ranked at once for all queries of a block.
PAGES_AT_ONCE = 128
#: Share by which bounds are widened, for rounding.
ROUNDING = 1e-6


def _root(vectors: DataFrame, rows: int, scale: int, dimensions: int) -> Vectors:
    """About ``BRANCHES`` vectors drawn at random."""
    drawn = vectors.sample(min(1.0, BRANCHES / max(rows, 1)), seed=7).limit(4 * BRANCHES).toArrow()
    places, whole = whole_rows(drawn.column(1), scale, dimensions)
    return Vectors(drawn.column(0).to_numpy()[places], whole)


def build_tree(vectors: DataFrame, root: Vectors, rows: int, scale: int, dimensions: int) -> DataFrame:
    """The pages of the tree over ``vectors`` (vec_id, embedding), written to the shared folder."""
    spark = vectors.sparkSession
    shared_root = spark.sparkContext.broadcast(root)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = shared_root.value
        squares = branches.lengths**2
        for batch in batches:
            places, whole = whole_rows(batch.column(1), scale, dimensions)
            piece = Vectors(batch.column(0).to_numpy(zero_copy_only=False)[places], whole)
            apart = squares - 2.0 * products(piece, branches)
            branch = apart.argmin(axis=1) if len(piece) else np.zeros(0, np.int64)
            distance = np.sqrt(np.maximum(apart[np.arange(len(piece)), branch] + piece.lengths**2, 0))
            packed = [row.tobytes() for row in piece.rows.astype(np.float32)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(piece.ids, pa.int64()),
                    pa.array(branch, pa.int32()),
                    pa.array(distance, pa.float32()),
                    pa.array(packed, pa.binary()),
                ],
                names=["vec_id", "branch", "distance", "vector"],
            )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        branches = shared_root.value
        for batch in batches:
            ids, branch = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            whole = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.float32).reshape(-1, dimensions)
            pages = []
            ends = np.append(np.flatnonzero(np.diff(branch)) + 1, len(ids))
            for first, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                for start in range(first, end, PAGE_SIZE):
                    page = slice(start, min(start + PAGE_SIZE, end))
                    centre = whole[page].mean(axis=0, dtype=np.float64)
                    to_centre = np.linalg.norm(whole[page] - centre, axis=1)
                    # Far entries first: a page is read only as far as its entries can matter.
                    order = np.argsort(-to_centre)
                    pages.append(
                        {
                            "branch": int(branch[start]),
                            "distance": float(np.linalg.norm(centre - branches.rows[branch[start]])),
                            "radius": float(to_centre.max()),
                            "centre": centre.tobytes(),
                            "ids": ids[page][order].tobytes(),
                            "to_centre": to_centre[order].tobytes(),
                            "vectors": whole[page][order].tobytes(),
                        }
                    )
            yield pa.RecordBatch.from_pylist(pages, schema=PAGE_TYPE)

    placed = vectors.select("vec_id", "embedding").mapInArrow(place, PLACED)
    partitions = max(spark.sparkContext.defaultParallelism, -(-rows // PARTITION_SIZE))
    # Ranges also split a branch that holds most vectors, and copies of one vector.
    ordered = placed.repartitionByRange(partitions, "branch", "distance", "vec_id")
    pages = ordered.sortWithinPartitions("branch", "distance", "vec_id").mapInArrow(pack, PAGES)
    return materialized(pages, "metric-tree")


PAGE_TYPE = pa.schema(
    [("branch", pa.int32()), ("distance", pa.float64()), ("radius", pa.float64())]
    + [(name, pa.binary()) for name in ("centre", "ids", "to_centre", "vectors")]
)


class Search:
    """The queries of one block with their best lists so far."""

    def __init__(self, queries: Vectors, root: Vectors, size: int):
        self.queries = queries
        self.best = BestLists(len(queries), size)
        self.root_reach = root.longest
        self.at_root = products(queries, root)
        # The root's vectors are candidates, too: they give each query a bar to start from.
        others = np.where(queries.ids[:, None] == root.ids, -np.inf, self.at_root)
        enough = others.shape[1] >= size
        self.least = np.partition(others, -size, axis=1)[:, -size] if enough else np.full(len(queries), -np.inf)

    def bars(self) -> np.ndarray:
        return np.maximum(self.best.bars(), self.least)

    def open_pages(self, batch: pa.RecordBatch) -> None:
        """Search the pages of ``batch``, for each query the most promising first."""
        branch, distance, radius = (batch.column(i).to_numpy() for i in range(3))
        queries, lengths = self.queries, self.queries.lengths
        slack = ROUNDING * queries.longest * (self.root_reach + float((distance + radius).max(initial=0.0)))
        bounds = self.at_root[:, branch] + lengths[:, None] * (distance + radius) + slack
        bars = self.bars()
        centres = np.full(bounds.shape, -np.inf)
        for page in range(batch.num_rows):
            rows = np.flatnonzero(bounds[:, page] >= bars)
            centre = np.frombuffer(batch.column(3)[page].as_py())
            centres[rows, page] = queries.rows[rows] @ centre
        bounds = np.minimum(bounds, centres + lengths[:, None] * radius + slack)
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(queries))
        for turn in range(batch.num_rows):
            chosen = order[active, turn]
            going = bounds[active, chosen] >= self.bars()[active]
            active, chosen = active[going], chosen[going]
            if not len(active):
                break
            by_page = np.argsort(chosen, kind="stable")
            for rows in np.split(active[by_page], np.flatnonzero(np.diff(chosen[by_page])) + 1):
                page = order[rows[0], turn]
                entries = self._entries(batch, page)
                for first in range(0, len(rows), QUERIES_AT_ONCE):
                    some = rows[first : first + QUERIES_AT_ONCE]
                    self._open(some, entries, centres[some, page], slack)

    def _entries(self, batch: pa.RecordBatch, page: int) -> tuple[Vectors, np.ndarray]:
        ids = np.frombuffer(batch.column(4)[page].as_py(), np.int64)
        vectors = np.frombuffer(batch.column(6)[page].as_py(), np.float32).reshape(len(ids), -1)
        return Vectors(ids, vectors), np.frombuffer(batch.column(5)[page].as_py())

    def _open(self, rows: np.ndarray, entries: tuple[Vectors, np.ndarray], at_centre: np.ndarray, slack: float) -> None:
        vectors, to_centre = entries
        bars = self.bars()[rows]
        # An entry nearer to the centre than this can't reach the query's bar.
        near = (bars - at_centre - slack) / np.maximum(self.queries.lengths[rows], 1e-9)
        reachable = int(np.searchsorted(-to_centre, -float(near.min()), side="right"))
        scores = products(self.queries, vectors, rows, reachable)
        scores[self.queries.ids[rows, None] == vectors.ids[:reachable]] = -np.inf
        size = self.best.size
        inside = scores >= bars[:, None].astype(scores.dtype)
        crowded = np.flatnonzero(inside.sum(axis=1) > size)
        if len(crowded):
            # Only a page's own best can enter a list.
            kth = np.partition(scores[crowded], -size, axis=1)[:, -size]
            inside[crowded] = scores[crowded] >= kth[:, None]
        q, e = np.nonzero(inside)
        self.best.add(rows[q], scores[q, e], vectors.ids[e])

    def found(self) -> pa.RecordBatch:
        """Entries of the lists that can be among the best of all tasks."""
        keys, scores, ids = self.best.taken()
        good = scores >= self.least[keys]
        return pa.RecordBatch.from_arrays(
            [pa.array(self.queries.ids[keys[good]]), pa.array(ids[good]), pa.array(scores[good])],
            names=["query_id", "vec_id", "score"],
        )


def best_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: int = 64,
    dimensions: int = 64,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """For each query the ``k`` vectors (vec_id, embedding) with the highest inner products.

    Scores are inner products of ``floor(scale * x)``; ties go to the smaller vec_id.  A
    vector is no match for a query with its own vec_id.  With fewer than ``k`` others, all
    are returned.

    Rows take no part when their id or vector is null, when the vector has another length
    than ``dimensions``, or when a component is null or not finite.  Vectors that repeat
    an id count one by one; a repeated query is taken once (its smallest vector).  Empty
    tables give an empty result, and other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", "embedding")
    asked = queries.where(F.col("vec_id").isNotNull() & usable("embedding", dimensions))
    asked = asked.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    blocks = -(-asked.count() // query_block)
    rows = vectors.count()
    if not blocks or not rows:
        return spark.createDataFrame([], RESULT)
    root = _root(vectors.where(usable("embedding", dimensions)), rows, scale, dimensions)
    if not len(root):
        # The draw missed every vector of a very small table.
        first = vectors.where(usable("embedding", dimensions)).limit(1).toArrow()
        places, whole = whole_rows(first.column(1), scale, dimensions)
        root = Vectors(first.column(0).to_numpy()[places], whole)
    if not len(root):
        return spark.createDataFrame([], RESULT)
    tree = build_tree(vectors, root, rows, scale, dimensions)
    folder = run_folder(spark, "best-products")
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        places, whole = whole_rows(mine.column(1), scale, dimensions)
        shared = spark.sparkContext.broadcast((Vectors(mine.column(0).to_numpy()[places], whole), root))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            state = Search(*shared.value, k)
            for batch in batches:
                for first in range(0, batch.num_rows, PAGES_AT_ONCE):
                    state.open_pages(batch.slice(first, PAGES_AT_ONCE))
            yield state.found()

        found = tree.mapInArrow(search, "query_id long, vec_id long, score long")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
        shared.unpersist()
    return spark.read.schema(RESULT).parquet(folder)


def best_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches for every twentieth row of ``embeddings`` among all other rows."""
    vectors = read_embeddings(spark, root)
    return best_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))
