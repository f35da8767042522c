"""Results that are replaced as a whole and can be read at any time.

Each write goes to a folder of its own, ``<folder>/version=<number>``, which counts once
Spark has marked it complete.  Readers take the newest complete version, so a refresh
that fails or is still running leaves the last one readable.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

COMPLETE_MARK = "_SUCCESS"


def version_path(folder: str, number: int) -> str:
    return f"{folder.rstrip('/')}/version={number}"


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest complete version under ``folder``, or None before the first."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/version=*/{COMPLETE_MARK}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    numbers = [int(re.search(r"version=(\d+)$", f.getPath().getParent().toString()).group(1)) for f in found]
    return version_path(folder, max(numbers)) if numbers else None


class OwnVersions:
    """Versions written by this process, of which only the newest few are kept.

    Versions of earlier runs are never removed.
    """

    def __init__(self, spark: SparkSession, keep: int = 3):
        self.spark = spark
        self.keep = keep
        self._written: dict[str, list[str]] = {}

    def written(self, folder: str, number: int) -> None:
        """Note that version ``number`` is complete and drop what it makes superfluous."""
        paths = self._written.setdefault(folder, [])
        path = version_path(folder, number)
        if path not in paths:
            paths.append(path)
        while len(paths) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(paths.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
