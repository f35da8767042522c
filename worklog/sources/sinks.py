"""Sinks: worklist snapshots, timesheet JSON and quarantine tables.

All writers replace their target folder (``overwrite``) or append a new,
uniquely named part; none removes a path it did not create in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Snapshot text format: headerless, '|'-delimited, NULL written as the text NULL,
# values written as they are (no padding, no trimming).  An empty text is
# written as "" so that it reads back as '' and not as NULL; fields holding a
# quote or a line break are quoted.
WORKLIST_CSV_OPTIONS = {
    "sep": "|",
    "header": "false",
    "nullValue": "NULL",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_worklist(df: DataFrame, path: str) -> None:
    """Replace the '|'-delimited snapshot at ``path``."""
    df.write.mode("overwrite").options(**WORKLIST_CSV_OPTIONS).csv(path)


def read_worklist(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot back by field, with the columns of ``schema``.

    Fields holding line breaks were written quoted, so records may span lines.
    """
    return spark.read.schema(schema).options(**WORKLIST_CSV_OPTIONS).option("multiLine", "true").csv(path)


def write_timesheets(df: DataFrame, path: str, only_present_weeks: bool = False) -> None:
    """One JSON record per author in a folder per ``week_start``.

    ``df`` holds ``author``, ``week_start`` and the timesheet as a struct column
    ``doc``; each record is ``{"author": ..., "TSProjects": [...], "Stats": {...}}``.
    With ``only_present_weeks`` only the week folders present in ``df`` are
    replaced (dynamic partition overwrite); other weeks stay as written.
    """
    writer = df.select("week_start", "author", "doc.*").write.mode("overwrite")
    if only_present_weeks:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("week_start").json(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Rejected rows with their reason, for inspection."""
    df.write.mode("overwrite").parquet(path)
