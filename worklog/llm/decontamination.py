"""Finds passages of a benchmark inside documents.

An item of the benchmark is split into windows of consecutive words.  A document
contains a window when the window's words stand in it one after another.  This is
a set join with containment 1: a text that contains all words of a window contains
its rarest one, so only that word (the prefix of the window's words when ordered by
how often all documents use them) is looked up.  The word's place in the window
gives the place where the window must start and end, which rules out matches that
would leave the document; what remains is compared word by word.

The benchmark is the query set: it is cut into blocks of a bounded size, each small
enough for a worker, and every document meets every block in turn.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklog.llm.documents import alnum_words, known_word_counts, materialized, read_table, with_text_columns

WINDOW_WORDS = 10
#: Characters of benchmark text that one block holds at most, unless a single item is longer.
BLOCK_CHARS = 1_000_000

#: For each rare word: the windows in which it is the rarest, as (place in the window, words, item ids).
Index = dict[bytes, list[tuple[int, list[bytes], list[str]]]]

FIELDS = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("__words", T.ArrayType(T.LongType())),
        T.StructField("__items", T.ArrayType(T.StringType())),
    ]
)


def windows_of(words: list[bytes], size: int) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text is one window, an empty one has none."""
    if not words:
        return []
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]


def index_windows(items: dict[tuple[bytes, ...], set[str]], uses: dict[bytes, int]) -> Index:
    """Windows by their rarest word; ``uses`` tells how often documents use each word."""
    index: Index = defaultdict(list)
    for window, ids in items.items():
        rarest = min(window, key=lambda w: (uses[w], w))
        index[rarest].append((window.index(rarest), list(window), sorted(ids)))
    return dict(index)


def find_windows(words: list[bytes], index: Index) -> tuple[set[int], set[str]]:
    """Places of the words that occurrences of windows cover, and the items of these windows."""
    covered: set[int] = set()
    found: set[str] = set()
    if index.keys().isdisjoint(words):
        return covered, found
    for at, word in enumerate(words):
        for place, window, ids in index.get(word, ()):
            start = at - place
            end = start + len(window)
            if start >= 0 and end <= len(words) and words[start:end] == window:
                covered.update(range(start, end))
                found.update(ids)
    return covered, found


def matcher(index: Broadcast) -> Callable[[], Callable[[str], tuple]]:
    def start():
        windows = index.value

        def match(text: str) -> tuple:
            words = alnum_words(text)
            covered, found = find_windows(words, windows)
            return len(words), sorted(covered), sorted(found)

        return match

    return start


def block_index(docs: DataFrame, items: DataFrame, window_words: int) -> Broadcast:
    """The index of one block of items; its text passes through Spark's driver."""
    windows: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for row in items.toLocalIterator():
        for window in windows_of(alnum_words(row["text"]), window_words):
            windows[window].add(row["item"])
    uses = known_word_counts(docs, frozenset(w for window in windows for w in window))
    return docs.sparkSession.sparkContext.broadcast(index_windows(windows, uses))


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """``docs`` with the benchmark windows that each text contains.

    Adds ``n_words``, ``hit_words`` (places of words inside an occurrence of a
    window, from 0) and ``item_ids`` (items with such windows, sorted as text).

    Null and empty texts have no words and no hits; items without words match
    nothing; an item without id counts as one with an empty id; repeated items
    count once; repeated documents each keep their own row; with an empty
    benchmark nothing is hit.  A benchmark beyond ``block_chars`` characters takes
    one pass over the documents for each block, written in between, so that a
    worker holds one block at a time.
    """
    items = benchmark.where("length(text) > 0").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text"
    )
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_chars))
    found = docs.withColumns(
        {"hit_words": F.array().cast("array<long>"), "item_ids": F.array().cast("array<string>")}
    )
    for block in range(blocks):
        if block:
            found = materialized(found, "benchmark-pass")
        of_block = items.where(F.expr(f"pmod(xxhash64(item, text), {blocks}) = {block}"))
        found = (
            with_text_columns(found, FIELDS, matcher(block_index(docs, of_block, window_words)))
            .withColumn("hit_words", F.array_sort(F.array_union("hit_words", "__words")))
            .withColumn("item_ids", F.array_sort(F.array_union("item_ids", "__items")))
            .drop("__words", "__items")
        )
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no window of the benchmark, with their own columns."""
    checked = docs.select(F.struct("*").alias("__row"), "text")
    return find_benchmark(checked, benchmark).where("size(hit_words) = 0").select("__row.*")


def benchmark_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document: how much of it stands in the benchmark, and in how many of its items."""
    found = find_benchmark(
        read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
