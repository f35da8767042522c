"""Read the tracker tables from its database over JDBC.

Large tables (issues, notes, texts) are read in parallel, each task with its own
range of ids.  Ids have gaps, so equal ranges would leave a few tasks with most rows:
the database counts the rows in many narrow ranges first, and these are joined to
``partitions`` stripes of about the same number of rows.  Every table is cast to its
declared schema, so downstream jobs see the same types as from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.sources.tables import SCHEMAS, TRACKER_TABLES, Tracker

#: Ranges counted by one query.
RANGES_AT_ONCE = 200

PARTITIONED = {"issues": "id", "bugnotes": "id", "bugnote_texts": "id"}


def _typed(df: DataFrame, name: str) -> DataFrame:
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_tracker_table(
    spark: SparkSession,
    url: str,
    name: str,
    table: str | None = None,
    properties: dict[str, str] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """One tracker table over JDBC, striped by id for the large tables."""
    props = dict(properties or {})
    source = table or name
    key = PARTITIONED.get(name)
    if key is None or partitions <= 1:
        return _typed(spark.read.jdbc(url, source, properties=props), name)
    stripes = balanced_stripes(spark, url, source, key, partitions, props)
    if not stripes:
        return _typed(spark.read.jdbc(url, source, properties=props), name)
    return _typed(spark.read.jdbc(url, source, predicates=stripes, properties=props), name)


def balanced_stripes(
    spark: SparkSession, url: str, source: str, key: str, partitions: int, properties: dict[str, str]
) -> list[str]:
    """Conditions on ``key`` that split the table into at most ``partitions`` parts of about equal size.

    Each round counts the rows in ranges of ids and splits those that hold too many.  The
    database does the counting; a few numbers for each range come back.
    """

    def counted(ranges: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """(first id, last id, rows) of each range."""
        sums = ", ".join(
            f"SUM(CASE WHEN {key} BETWEEN {low} AND {high} THEN 1 ELSE 0 END) AS n{i}" for i, (low, high) in enumerate(ranges)
        )
        low, high = ranges[0][0], ranges[-1][1]
        query = f"(SELECT {sums} FROM {source} WHERE {key} BETWEEN {low} AND {high}) counted"
        row = spark.read.jdbc(url, query, properties=properties).first()
        return [(*r, int(n or 0)) for r, n in zip(ranges, row, strict=True)]

    def split(low: int, high: int) -> list[tuple[int, int]]:
        width = max(1, -(-(high - low + 1) // RANGES_AT_ONCE))
        return [(start, min(start + width - 1, high)) for start in range(low, high + 1, width)]

    table = spark.read.option("pushDownAggregate", "true").jdbc(url, source, properties=properties)
    low, high = table.agg(F.min(key), F.max(key)).first()
    # As the database spells and quotes it.
    name = next(c for c in table.columns if c.lower() == key.lower())
    key = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(name)
    if low is None:
        return []
    ranges = counted(split(int(low), int(high)))
    share = max(1, -(-sum(n for *_, n in ranges) // partitions))
    while crowded := next((r for r in ranges if r[2] > share and r[1] > r[0]), None):
        at = ranges.index(crowded)
        ranges[at : at + 1] = counted(split(*crowded[:2]))
    stripes: list[list[int]] = []
    for first, last, rows in ranges:
        if stripes and stripes[-1][2] + rows <= share:
            stripes[-1][1:] = [last, stripes[-1][2] + rows]
        else:
            stripes.append([first, last, rows])
    conditions = [f"{key} BETWEEN {first} AND {last}" for first, last, _ in stripes]
    return [*conditions, f"{key} IS NULL OR {key} < {low} OR {key} > {high}"]


def read_tracker(
    spark: SparkSession,
    url: str,
    tables: dict[str, str] | None = None,
    properties: dict[str, str] | None = None,
    partitions: int = 64,
) -> Tracker:
    """A Tracker whose six tables are read over JDBC (``tables`` maps our names to theirs)."""
    names = tables or {}
    frames = {
        name: read_tracker_table(spark, url, name, names.get(name, name), properties, partitions)
        for name in TRACKER_TABLES
    }
    return Tracker(spark, None, frames=frames)
