"""Rejects documents by rules of rising effort.

A rule costs time and rejects a share of what it sees.  Both are estimated on a
sample, and rules run in the order of rejections per cost, so most bad documents go
before an expensive rule looks at them.  A document is kept when no rule rejects it,
so the order, and thus the sample, changes the speed alone.

Everything runs as Spark expressions.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.llm.documents import materialized, read_table

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
SAMPLE_TEXTS = 2_000

#: Conditions that reject a document, over its text and the columns of ``with_text_statistics``.
RULES = {
    "many symbols": "n_symbols > 0.1 * n_words",
    "word length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "repeated lines": r"n_dup_lines >= 5 AND 2 * n_dup_lines > regexp_count(text, r'\n') + 1",
    "capitals": r"2 * regexp_count(text, r'\p{Lu}') > word_chars",
    "few letters": r"2 * regexp_count(text, r'\p{L}') < word_chars",
    "shouted": "regexp_count(text, r'[!?]{2}') > 0.2 * n_words",
}


def _repeated_words(window: int) -> str:
    """SQL for the number of words in runs of ``window`` words that the text holds twice or more.

    Runs are told apart by their hash.  Sorted by it, equal runs are neighbours; each
    of their starts covers ``window`` words, less what the start before it covers.
    ``transform(array(x), name -> ...)[0]`` names a value, so that it is computed once.
    """
    run = ", ".join(f"words[i + {k}]" for k in range(window))
    return f"""
        CASE WHEN n_words <= {window} THEN 0L ELSE
        transform(array(transform(sequence(0, int(n_words) - {window}), i -> xxhash64({run}))), runs ->
          CASE WHEN size(array_distinct(runs)) = size(runs) THEN 0L ELSE
          transform(array(sort_array(transform(runs, (h, i) -> struct(h, i)))), sorted ->
            aggregate(
              sort_array(transform(
                filter(sorted, (e, k) -> coalesce(e.h = get(sorted, k - 1).h, false)
                                      OR coalesce(e.h = get(sorted, k + 1).h, false)),
                e -> e.i)),
              struct(-{window} AS last, 0L AS n),
              (a, i) -> struct(i AS last, a.n + least({window}, i - a.last) AS n),
              a -> a.n))[0] END)[0] END"""


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text; a null text counts as an empty one.

    Adds ``n_words`` (separated by white space), ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words`` (words in runs of five that occur twice or more).
    """
    split = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "words", F.filter(F.split("text", SPACE + "+"), lambda w: w != "")
    )
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.withColumns({"n_words": F.size("words").cast("long"), "lines": lines})
    return counted.withColumns(
        {
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.expr(_repeated_words(WINDOW)),
        }
    ).drop("words", "lines")


def by_rejections_per_cost(docs: DataFrame, rules: dict[str, str], sample_texts: int = SAMPLE_TEXTS) -> list[str]:
    """Names of ``rules``, those first that reject most for the time they take on a sample of ``docs``."""
    total = docs.count()
    if not total:
        return list(rules)
    sample = with_text_statistics(docs.select("text").sample(min(1.0, sample_texts / total), seed=11))
    sample = materialized(sample, "rule-sample")

    def measured(condition: str) -> tuple[int, float]:
        began = time.perf_counter()
        rejected = sample.where(condition).count()
        return rejected, time.perf_counter() - began

    measured("length(text) < 0")  # reads the sample once, so that no rule pays for the first reading
    _, reading = measured("length(text) < 0")
    gain = {}
    for name, condition in rules.items():
        rejected, seconds = measured(condition)
        gain[name] = rejected / max(seconds - reading, 0.001)
    return sorted(rules, key=lambda name: -gain[name])


def judge(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``docs`` with the text statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of them repeated.  Rows that
    pass go through ``rules`` until one rejects them.  Null and empty texts fail;
    repeated rows are judged alike; an empty table stays empty.
    """
    counted = with_text_statistics(docs)
    order = by_rejections_per_cost(docs, rules)
    rejected = F.when(F.col("base_failed"), True)
    for name in order:
        rejected = rejected.when(F.expr(rules[name]), True)
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", ~rejected.otherwise(False))


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the rules keep it."""
    judged = judge(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
