"""Row numbers within groups that stay exact when one group is very large.

A plain ``row_number().over(Window.partitionBy(g).orderBy(...))`` sends every
row of a group to one task.  When one group holds a large share of the table
(a standing ticket that collects a tenth of all notes), that task becomes the
job.

``group_row_number`` splits each group into slices by a ``slice`` column that
follows the sort order (for notes sorted newest first: the week of
submission).  Each (group, slice) is numbered in its own window partition, and
each slice's offset is the number of rows of the same group in the slices
ordered before it, taken from a small per-(group, slice) count table.  The
result equals the plain window's row numbers, and is deterministic: slices
come from the data, not from partition ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_row_number(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    slice_key: Column,
    slice_descending: bool = True,
    name: str = "row_number",
) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``group`` in ``order``.

    ``order`` must make rows unique within a group (end it with a key column).
    ``slice_key`` must not decrease along ``order`` when ``slice_descending`` is
    False, and must not increase along it when True (e.g. the week of a date
    that ``order`` sorts descending).
    """
    sliced = df.withColumn("_slice", slice_key)
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    )
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    slice_order = F.desc("_slice") if slice_descending else F.asc("_slice")
    before = Window.partitionBy(*group).orderBy(slice_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    out = local.join(offsets, [*group, "_slice"], "inner")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop(
        "_slice", "_local", "_offset"
    )
