"""Exact token counts of texts without shuffling a word.

A byte-level BPE tokenizer first splits a text into pre-tokens (a word with the
space before it, a run of digits, of punctuation or of white space) and encodes
each by itself.  So a text's count is the sum over its pre-tokens, and a table of
pre-token lengths replaces most of the encoding:

* first tier: the lengths of the most frequent pre-tokens, counted on a bounded
  sample of texts and broadcast; at most ``table_size`` entries.
* second tier: what the table lacks is encoded once by the tokenizer and kept in
  the worker's own cache, which is emptied when full.

The sample and the table's size change the speed alone, never a count.  A tokenizer that
splits or changes texts in another way encodes them whole.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from worklog.llm.documents import read_table, with_text_columns

#: How byte-level BPE tokenizers of this family split a text into pre-tokens.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Texts with characters outside this set are encoded whole: libraries differ in the
#: Unicode version of their tables, and so in what they call a letter or white space.
PLAIN = re.compile(r"[\t\n\r\x20-\x7E¡-ɏΑ-ΡΣ-ωА-я‐-‧€]*")

TABLE_SIZE = 50_000
SAMPLE_TEXTS = 5_000
CACHE_SIZE = 500_000
LONGEST_CACHED = 64

FIELDS = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])


def _letters_of_bytes() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte.

    Printable bytes stand for themselves; the others, in order, for the letters from U+0100 on.
    """
    itself = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in itself]
    return {b: chr(b) for b in itself} | {b: chr(0x100 + i) for i, b in enumerate(others)}


LETTERS_OF_BYTES = _letters_of_bytes()


def load_tokenizer(described: str) -> Tokenizer:
    """A tokenizer from its JSON text; it neither cuts texts nor fills them up."""
    tokenizer = Tokenizer.from_str(described)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encodes_pre_tokens(described: str) -> bool:
    """Whether the tokenizer takes texts as they are and encodes each of their ``PRE_TOKENS`` by itself."""
    settings = json.loads(described)
    split = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space", True)
        and settings["model"].get("type") == "BPE"
    )


def encoded_length(tokenizer: Tokenizer, pre_token: str) -> int:
    """Tokens of one pre-token, from the tokenizer's merges alone."""
    return len(tokenizer.model.tokenize(pre_token.encode().decode("latin-1").translate(LETTERS_OF_BYTES)))


class PreTokenLengths(dict):
    """Lengths in tokens by pre-token; a missing one is encoded and kept."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = tokenizer

    def __missing__(self, pre_token: str) -> int:
        n = encoded_length(self.tokenizer, pre_token)
        if len(pre_token) <= LONGEST_CACHED:
            if len(self) >= len(self.frequent) + CACHE_SIZE:
                self.clear()
                self.update(self.frequent)
            self[pre_token] = n
        return n


def token_counter(tokenizer: Tokenizer, special: list[str], frequent: dict[str, int] | None):
    """A function from a text to its number of tokens; without ``frequent`` all texts are encoded whole.

    The tokenizer takes the strings of its special tokens out of a text first, so
    texts that hold one are encoded whole, like texts with uncommon characters.
    """

    def whole(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)

    if frequent is None:
        return whole
    lengths = PreTokenLengths(frequent, tokenizer)

    def count(text: str) -> int:
        if PLAIN.fullmatch(text) and not any(s in text for s in special):
            return sum(map(lengths.__getitem__, PRE_TOKENS.findall(text)))
        return whole(text)

    return count


def frequent_pre_tokens(docs: DataFrame, table_size: int, sample_texts: int) -> list[str]:
    """The most frequent pre-tokens of about ``sample_texts`` texts, spread over all partitions."""
    total = docs.count()
    if not total:
        return []
    sample = docs.select("text").sample(min(1.0, sample_texts / total), seed=7)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(p for p in PRE_TOKENS.findall(text.as_py() or "") if len(p) <= LONGEST_CACHED)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["piece", "n"]
        )

    counted = sample.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r["piece"] for r in counted.orderBy(F.desc("n"), "piece").limit(table_size).collect()]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    table_size: int = TABLE_SIZE,
    sample_texts: int = SAMPLE_TEXTS,
) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each text.

    ``tokenizer_file`` is a tokenizer's JSON file on Spark's driver;
    it is sent to the workers.  Counts are the library's own, without tokens added
    at the start or end.  A null or empty text has 0 tokens; every row, repeated
    ones too, keeps its own result; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        described = f.read()
    special = [t["content"] for t in json.loads(described)["added_tokens"]]
    table = None
    if encodes_pre_tokens(described):
        tokenizer = load_tokenizer(described)
        table = {p: encoded_length(tokenizer, p) for p in frequent_pre_tokens(docs, table_size, sample_texts)}
    shared = spark.sparkContext.broadcast((described, table))

    def start():
        own, frequent = shared.value
        count = token_counter(load_tokenizer(own), special, frequent)
        return lambda text: (len(text.encode("utf-8", "replace")), count(text))

    return with_text_columns(docs, FIELDS, start)


def token_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
