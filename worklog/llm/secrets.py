"""Finds credentials in versioned texts and remembers what has been scanned.

A text is a blob named by the hash of its content, so a text that stands under many
ids, or in many versions, is scanned once.  A ledger records for every blob which
rules, in which version, have seen it and where they matched.  A scan reads the
ledger, looks only at pairs of blob and rule version that are new, and appends what
it finds; findings are then joined back to all rows that hold the blob.

Everything runs as Spark expressions.  Places count characters (code points).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.llm.documents import materialized, read_table
from worklog.session import run_folder
from worklog.sources.versions import latest_version, version_path

LEDGER = "blob binary, rules array<string>, spans array<struct<start: bigint, place: int, end: bigint, rule: string>>"


@dataclass(frozen=True)
class Rule:
    """A kind of credential: matches of ``pattern`` whose ``group`` has ``least`` characters or more.

    A change of pattern needs a new ``version``, so that old blobs are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # A run of 32 or more is the same as a run of any length that is dropped when shorter.
    Rule("hex", r"[0-9a-f]{32,}"),
)

MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private-key", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url-login", r"[a-z][a-z0-9+.-]{1,15}://[^/\s:@]{1,64}:[^/\s:@]{1,64}@"),
)

RULES = BASE_RULES + MORE_RULES


def blob_of(text: str = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _parts(rule: Rule) -> Column:
    """Null without a match; else the lengths of every gap between matches, match and group, in order."""
    pattern, text = F.lit(rule.pattern), F.col("text")
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("group"),
    )
    lengths = F.transform(
        found,
        lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("match"), F.length(x["group"]).alias("group")
        ),
    )
    return F.when(F.array_contains("rules", rule.name) & text.rlike(rule.pattern), lengths)


def scan_new_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the texts of ``docs`` that some rule, in its present version, has not seen.

    A ledger row holds ``blob``, the names of the ``rules`` that scanned it, and their
    ``spans`` as (start, place, end, rule): ``place`` is the rule's number in ``rules``,
    ends are exclusive.  Append the result to the ledger given.
    """
    names = F.array(*(F.lit(r.name) for r in rules))
    texts = docs.select(blob_of().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if ledger is None:
        texts = texts.withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        unseen = docs.select(blob_of().alias("blob")).distinct().join(seen, "blob", "left")
        unseen = unseen.select("blob", F.array_except(names, F.coalesce("seen", F.array())).alias("rules"))
        texts = texts.join(unseen.where("size(rules) > 0"), "blob")
    blobs = texts.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    by_rule = [
        F.struct(F.lit(i).alias("place"), F.lit(r.name).alias("rule"), F.lit(r.least).alias("least"), _parts(r).alias("parts"))
        for i, r in enumerate(rules)
    ]
    scanned = blobs.select("blob", "rules", F.filter(F.array(*by_rule), lambda x: x["parts"].isNotNull()).alias("hits"))
    scanned = materialized(scanned, "secret-scan")

    upto = Window.partitionBy("blob", "place").orderBy("at")
    spans = (
        scanned.select("blob", F.inline("hits"))
        .select("blob", "place", "rule", "least", F.posexplode("parts").alias("at", "part"))
        .where("part.match IS NOT NULL")
        .withColumn("end", F.sum(F.expr("cast(part.gap + part.match AS long)")).over(upto))
        .where("part.group >= least")
        .select("blob", F.struct((F.col("end") - F.col("part.match")).alias("start"), "place", "end", "rule").alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
    return scanned.select("blob", "rules").join(spans, "blob", "left")


def find_secrets(docs: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of ``docs``, from a ledger that has seen all of its texts.

    Spans are (start, place, end, kind), in order.  Null texts count as empty ones;
    repeated rows each get the findings of their text; an empty table gives an empty one.
    """
    kinds = F.create_map(*(F.lit(x) for r in rules for x in (r.name, r.kind)))
    # The ledger may have been written for rules in another order.
    places = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)))
    found = ledger.where("size(spans) > 0").select("blob", F.explode("spans").alias("span"))
    found = found.withColumn("kind", kinds[F.col("span.rule")]).where("kind IS NOT NULL").groupBy("blob")
    found = found.agg(F.sort_array(F.collect_set(F.struct("span.start", places[F.col("span.rule")].alias("place"), "span.end", "kind"))).alias("spans"))
    held = docs.select("doc_id", blob_of().alias("blob")).join(found, "blob", "left")
    empty = F.array().cast("array<struct<start: bigint, place: int, end: bigint, kind: string>>")
    return held.select("doc_id", F.coalesce("spans", empty).alias("spans"))


def scan_into(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger stored under ``path`` has not seen, add it there, and return the whole ledger."""
    spark = docs.sparkSession
    known = latest_version(spark, path)
    ledger = spark.read.schema(LEDGER).parquet(f"{path}/version=*") if known else None
    number = int(known.rsplit("=", 1)[1]) + 1 if known else 0
    scan_new_blobs(docs, ledger, rules).write.mode("overwrite").parquet(version_path(path, number))
    return spark.read.schema(LEDGER).parquet(f"{path}/version=*")


def secret_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: how many of each base kind, and where all of them stand."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, scan_into(docs, run_folder(spark, "secret-ledger")))
    base = F.filter("spans", lambda s: s["place"] < len(BASE_RULES))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans"))
