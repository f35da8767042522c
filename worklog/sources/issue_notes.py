"""Tracker notes stored by issue, so that reports per issue don't shuffle them again.

Notes lie in buckets by issue, sorted inside.  Spark groups such a table by issue, or by
issue and writer, where it lies.  One bucket is read by one task, so an issue with more
notes than a bucket should hold is kept apart in plain files; its notes are added up by
many tasks, which shuffle one row each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.operators import tracker as tr

NOTES_PER_BUCKET = 2_000_000


class IssueNotes:
    """A stored note table; ``quiet`` is bucketed by issue, ``busy`` holds the issues too large for that."""

    def __init__(self, quiet: DataFrame, busy: DataFrame):
        self.quiet = quiet
        self.busy = busy

    @classmethod
    def write(cls, notes: DataFrame, path: str, notes_per_bucket: int = NOTES_PER_BUCKET) -> IssueNotes:
        """Store ``notes`` under the new folder ``path``."""
        spark = notes.sparkSession
        counts = notes.groupBy("bug_id").count().persist()
        total = counts.agg(F.sum("count")).first()[0] or 0
        buckets = max(1, -(-total // notes_per_bucket))
        # Fewer than there are buckets, as each outweighs one.
        busy = F.broadcast(counts.where(F.col("count") > notes_per_bucket).select("bug_id"))
        notes.join(busy, "bug_id", "left_semi").select(*notes.columns).write.parquet(f"{path}/busy")
        quiet = notes.join(busy, "bug_id", "left_anti").select(*notes.columns).repartition(buckets, "bug_id")
        table = f"issue_notes_{uuid.uuid4().hex}"
        quiet.write.bucketBy(buckets, "bug_id").sortBy("bug_id", "reporter_id").option("path", f"{path}/quiet").saveAsTable(table)
        counts.unpersist()
        return cls(spark.table(table), spark.read.schema(notes.schema).parquet(f"{path}/busy"))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> IssueNotes:
        """The notes that another session stored under ``path``."""
        busy = spark.read.parquet(f"{path}/busy")
        quiet = spark.read.parquet(f"{path}/quiet")
        # The bucket's number ends the name of its file: ..._00012.c000...
        numbers = quiet.select(F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int").alias("n"))
        buckets = (numbers.agg(F.max("n")).first()[0] or 0) + 1
        table = f"issue_notes_{uuid.uuid4().hex}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in quiet.schema)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet "
            f"CLUSTERED BY (bug_id) SORTED BY (bug_id, reporter_id) INTO {buckets} BUCKETS LOCATION '{path}/quiet'"
        )
        return cls(spark.table(table), busy)

    def notes(self) -> DataFrame:
        return self.quiet.unionByName(self.busy)

    def by_issue(self, summary: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``summary`` of the notes, which groups them by issue and perhaps more."""
        return summary(self.quiet).unionByName(summary(self.busy))

    def newest_notes(self) -> DataFrame:
        """The newest note of each issue, as the assigned worklist takes it."""
        return self.by_issue(lambda notes: tr.latest_note(notes, ["bug_id"]))

    def last_notes(self) -> DataFrame:
        """Each writer's last note on each issue, as the reminder worklist takes it."""
        return self.by_issue(tr.last_note_by_writer)
