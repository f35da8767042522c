"""Folders of text files, ``<root>/author=<login>/<any name>``, with one row for each file.

Files are read whole, so the lines of one stay together.  Spark lists no file of zero
length; such a file gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_path(path: str) -> Column:
    """A file path as it was given; file metadata holds it encoded for addresses."""
    # A plus sign stands for itself in a path; decoding would turn it into a space.
    return F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B")))


def text_files(spark: SparkSession, root: str, names: str = "*", stream: bool = False, **options: str) -> DataFrame:
    """(path, author, file_name, body, modified_at) of the files whose names match the glob ``names``.

    With ``stream``, files count as they arrive, each once.
    """
    reader = (spark.readStream if stream else spark.read).options(**options)
    # Declared, since a login of digits would be read as a number.
    raw = reader.schema("value string, author string").text(root, wholetext=True, pathGlobFilter=names)
    path = decoded_path("_metadata.file_path")
    return raw.select(
        path.alias("path"),
        "author",
        F.element_at(F.split(path, "/"), -1).alias("file_name"),
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )


def listed_files(spark: SparkSession, root: str) -> DataFrame:
    """(author, file_name, modified_at, length) of all files, without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    parts = F.split("path", "/")
    return files.select(
        F.regexp_extract(F.element_at(parts, -2), "^author=(.*)$", 1).alias("author"),
        F.element_at(parts, -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        "length",
    )
