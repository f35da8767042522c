"""Reading text tables and running per-text functions over them.

Every operator here reads the columns ``doc_id`` and ``text`` of a table of
documents.  A null text counts as an empty one.  ``with_text_columns`` adds
computed columns next to the existing ones; an existing column with the name of
a computed one (ignoring case) is replaced by it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklog.session import run_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

#: Bytes that separate words made of letters and digits: everything below 0x80 but 0-9, A-Z and a-z.
#: Letters A-Z become lower-case ones; bytes of characters beyond ASCII belong to words.
ALNUM_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def alnum_words(text: str) -> list[bytes]:
    """Lower-cased words of letters and digits, as UTF-8 bytes."""
    return text.encode("utf-8", "replace").translate(ALNUM_WORDS).split()


def row_key() -> Column:
    """16 bytes that stand for a document: its id and its text.

    Rows with the same id and the same text share a key and are treated alike, so
    the key survives retried tasks, which row numbers made at run time do not.
    """
    id_text = F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))
    return F.unhex(F.md5(F.concat_ws(":", id_text, F.coalesce(F.col("text"), F.lit("")))))


def materialized(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read back, so that later steps do not repeat its work."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_columns(
    docs: DataFrame, fields: T.StructType, start: Callable[[], Callable[[str], tuple]]
) -> DataFrame:
    """``docs`` with the columns ``fields``, computed from each row's text.

    ``start`` runs once in each task and returns the function that maps a text to
    the values of ``fields``.
    """
    names = [f.name for f in fields]
    taken = {n.lower() for n in names}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    schema = T.StructType([*kept, *fields])
    types = [_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            rows = [compute(text.as_py() or "") for text in batch.column("__text")]
            values = zip(*rows, strict=True) if rows else [[] for _ in names]
            arrays = [pa.array(list(v), t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))] + arrays, names=[f.name for f in schema]
            )

    given = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col("text").alias("__text"))
    return given.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    plain = {
        T.StringType(): pa.string(),
        T.LongType(): pa.int64(),
        T.IntegerType(): pa.int32(),
        T.DoubleType(): pa.float64(),
        T.FloatType(): pa.float32(),
        T.BooleanType(): pa.bool_(),
        T.BinaryType(): pa.binary(),
    }
    return pa.list_(_arrow_type(kind.elementType)) if isinstance(kind, T.ArrayType) else plain[kind]


def known_word_counts(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How often each of ``words`` occurs in all documents.

    ``words`` must be bounded: it is sent to every task, and one count for each
    comes back.  Tasks count before the shuffle.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(words, 0)
        for batch in batches:
            for text in batch.column(0):
                for word in filter(words.__contains__, alnum_words(text.as_py() or "")):
                    found[word] += 1
        seen = {w: n for w, n in found.items() if n}
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(words, 0) | {bytes(r["word"]): r["n"] for r in counted.collect()}
