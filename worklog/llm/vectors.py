"""Vectors of whole numbers, exact products of them, and lists of the best matches.

Embeddings are scaled and rounded down, so that scores are whole numbers and every
machine ranks them alike.  Components are limited to 2^25 / sqrt(dimensions), far above
what embeddings hold; below that limit all sums here are exact in floating point.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"

#: Score and id of a place that nothing has taken yet.
NO_SCORE = -(2**62)
NO_ID = 2**63 - 1


def read_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(f"{root.rstrip('/')}/embeddings.parquet")


def usable(vector: str, dimensions: int) -> Column:
    """The rows that ``whole_rows`` keeps, as a filter."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_rows(column: pa.Array, scale: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """The usable rows of a column of arrays: their places, and ``floor(scale * x)`` as a matrix.

    Left out are null arrays, those of another length and those with a null, an
    infinite or an undefined component.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    fits = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    values = column.filter(fits).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    limit = math.floor(2**25 / math.sqrt(dimensions))
    whole = np.clip(np.floor(values[finite] * scale), -limit, limit)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[finite], whole


class Vectors:
    """Rows of whole numbers with their ids and lengths."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids = ids
        self.rows = rows
        self.lengths = np.sqrt(np.einsum("ij,ij->i", rows, rows, dtype=np.float64))
        self.longest = float(self.lengths.max(initial=0.0))
        self._single: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.ids)

    def single(self) -> np.ndarray:
        if self._single is None:
            self._single = self.rows.astype(np.float32)
        return self._single


def products(a: Vectors, b: Vectors, rows: slice | np.ndarray = slice(None), upto: int | None = None) -> np.ndarray:
    """Exact inner products of ``a``'s ``rows`` with the first ``upto`` rows of ``b``."""
    # Single precision holds every whole number below 2^24; no partial sum exceeds the lengths' product.
    if a.longest * b.longest < 2**24:
        return a.single()[rows] @ b.single()[:upto].T
    return a.rows[rows].astype(np.float64) @ b.rows[:upto].astype(np.float64).T


class BestLists:
    """For each key the ``size`` best (score, id) so far: higher scores first, ties by smaller id."""

    def __init__(self, keys: int, size: int):
        self.size = size
        self.scores = np.full((keys, size), NO_SCORE, np.int64)
        self.ids = np.full((keys, size), NO_ID, np.int64)

    def bars(self) -> np.ndarray:
        """The score that a newcomer must reach, per key."""
        return self.scores[:, -1]

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(keys):
            return
        touched = np.unique(keys)
        keys = np.concatenate([np.repeat(touched, self.size), keys])
        scores = np.concatenate([self.scores[touched].ravel(), scores.astype(np.int64)])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        starts = np.searchsorted(keys, touched)
        place = np.arange(len(keys)) - np.repeat(starts, np.diff(np.append(starts, len(keys))))
        kept = place < self.size
        self.scores[keys[kept], place[kept]] = scores[order][kept]
        self.ids[keys[kept], place[kept]] = ids[order][kept]

    def taken(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys, scores and ids of all taken places."""
        keys, places = np.nonzero(self.scores > NO_SCORE)
        return keys, self.scores[keys, places], self.ids[keys, places]
