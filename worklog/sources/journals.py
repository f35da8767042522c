"""Daily Markdown journals: name rules, scan of raw files, quarantine.

A journal is a file named ``yyyyMMdd - Ddd.md``: a valid calendar date and its
English three-letter day name with that case.  The journal date comes from the
name; a zero-length file counts as a missing day.  Rows that are not journals
are kept aside with the first rule they break.

Two inputs share one shape, ``(path, author, file_name, body, modified_at)``:
a table of files already landed, or a folder tree ``<root>/author=<login>/``
of raw files read by ``scan_journal_folder``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.functions.dates import day_name
from worklog.sources.text_files import text_files

# File-name shape of a journal: 8 digits, ' - ', 3 letters, '.md' (exact case).
JOURNAL_NAME_SHAPE = r"^[0-9]{8} - [A-Za-z]{3}\.md\z"
# Raw-file glob used when listing a journal folder (any case of '.md').
JOURNAL_FILE_GLOB = "???????? - ???.[mM][dD]"

REASON_BAD_NAME = "bad_name"
REASON_BAD_DATE = "bad_date"
REASON_WRONG_DAY = "wrong_day"
REASON_EMPTY = "empty"


def name_date(file_name: str | Column = "file_name") -> Column:
    """The date in the first 8 characters of a file name, NULL when not a date."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")


def journal_reason(file_name: str = "file_name", body: str | None = "body") -> Column:
    """First journal rule a row breaks, NULL for a usable journal; without ``body`` only the name is judged."""
    fn = F.col(file_name)
    d = name_date(fn)
    reason = (
        F.when(~fn.rlike(JOURNAL_NAME_SHAPE), F.lit(REASON_BAD_NAME))
        .when(d.isNull(), F.lit(REASON_BAD_DATE))
        .when(day_name(d) != F.substring(fn, 12, 3), F.lit(REASON_WRONG_DAY))
    )
    return reason if body is None else reason.when(F.length(F.col(body)) == 0, F.lit(REASON_EMPTY))


def classify_journal_files(files: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL for journals) and ``journal_date`` (from the name)."""
    return files.withColumn("reason", journal_reason()).withColumn(
        "journal_date", F.when(F.col("reason").isNull(), name_date("file_name"))
    )


def journal_rows(files: DataFrame) -> DataFrame:
    """Usable journal rows, repeats not yet removed (a narrow filter)."""
    return (
        classify_journal_files(files)
        .where(F.col("reason").isNull())
        .select("author", "journal_date", "file_name", "body")
    )


def journal_scan(files: DataFrame) -> DataFrame:
    """One journal per (author, journal_date), body unchanged."""
    return journal_rows(files).dropDuplicates(["author", "journal_date"])


def journal_quarantine(files: DataFrame) -> DataFrame:
    """One row per distinct path that is not a usable journal, with the reason."""
    bad = classify_journal_files(files).where(F.col("reason").isNotNull())
    return bad.select("path", "author", "file_name", "reason").dropDuplicates(["path"])


def week_filter(dates: list) -> Column:
    """Rows whose file name starts with one of ``dates`` (e.g. a week's) as yyyyMMdd.

    ``startswith`` filters reach the Parquet scan as pushed predicates, so only
    the week's files are read.
    """
    cond = F.lit(False)
    for d in dates:
        cond = cond | F.col("file_name").startswith(d.strftime("%Y%m%d"))
    return cond


def scan_journal_folder(spark: SparkSession, root: str, stream: bool = False) -> DataFrame:
    """Raw journal files under ``root/author=<login>/`` as one row per file; with ``stream``, as they arrive."""
    return text_files(spark, root, JOURNAL_FILE_GLOB, stream)
