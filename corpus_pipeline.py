"""Turns a table of documents into packed training sequences.

Each stage takes the documents its predecessor kept and writes what it keeps; the
last one returns sequences.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/sequences")

The folder holds ``documents.parquet``, ``labels.parquet`` (quality labels for some of
the documents) and ``benchmark.parquet`` (texts that no training document may contain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worklog.llm import classifier, decontamination, line_dedup, packing, simhash
from worklog.llm.documents import materialized, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier, learned from the quality labels, rejects."""
    labels = read_table(spark, root, "labels").where(~classifier.held_out())
    return classifier.good_documents(docs, classifier.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep repeated runs of lines only where they occur first."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack what is left into sequences of equal length."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
