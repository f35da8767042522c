"""Scores the quality of documents from their passages.

Attention-based multiple-instance learning: labels belong to documents, yet what
makes a document bad may stand in a few of its passages.  Every passage is encoded,
a gate learns from the document labels how much each passage counts, and the
weighted mean of the encoded passages is scored::

    h = tanh(x E)                      x: the passage's features
    a = softmax((tanh(h V) * sigmoid(h U)) w)
    score = sigmoid((a h) c + b)

Features describe how a passage is written, not what it is about: frequencies of
pairs of character kinds, repetition and word lengths.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklog.llm.documents import materialized, read_table, with_text_columns

PASSAGE_WORDS = 128
#: Labelled documents that training reads at most.
TRAINING_DOCS = 4_000
#: Most memory that the features of their passages take on the driver.
TRAINING_BYTES = 64_000_000

KINDS = 8


def _kind(byte: int) -> int:
    """Kinds of bytes: lower case, upper case, digit, space, sentence mark, bracket or quote, symbol, beyond ASCII."""
    char = chr(byte)
    if byte >= 128:
        return 7
    if char.islower() or char.isupper():
        return int(char.isupper())
    if char.isdigit():
        return 2
    if byte <= 32:
        return 3
    return 4 if char in ".,;:!?" else 5 if char in "()[]{}'\"-" else 6


KIND_OF_BYTE = bytes(_kind(b) for b in range(256))
N_FEATURES = KINDS * KINDS + 6


def passage_features(words: list[bytes]) -> np.ndarray:
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not words:
        return out
    kinds = np.frombuffer(b" ".join(words).translate(KIND_OF_BYTE) + b"\x03", dtype=np.uint8)
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    out[: KINDS * KINDS] = np.sqrt(pairs / (len(kinds) - 1))
    counts = Counter(words)
    n = len(words)
    out[-6:] = (
        len(counts) / n,
        max(counts.values()) / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        len(set(zip(words, words[1:], strict=False))) / n,
        min(len(kinds) / n, 30) / 30,
        min(n, PASSAGE_WORDS) / PASSAGE_WORDS,
    )
    return out


def document_features(text: str) -> np.ndarray:
    """One row for each passage of ``PASSAGE_WORDS`` words; an empty text is one empty passage."""
    words = text.encode("utf-8", "replace").split()
    return np.stack([passage_features(words[i : i + PASSAGE_WORDS]) for i in range(0, max(1, len(words)), PASSAGE_WORDS)])


@dataclass
class AttentionModel:
    """Weights by name; see the module's description for what they do."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, bag: np.ndarray, bags: int) -> dict[str, np.ndarray]:
        """``x``: passages of all documents; ``bag``: the document of each, in rising order."""
        w = self.weights
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["E"])
        t, g = np.tanh(h @ w["V"]), 1 / (1 + np.exp(-(h @ w["U"])))
        raw = (t * g) @ w["w"]
        starts = np.searchsorted(bag, np.arange(bags))
        e = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["c"] + w["b"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def gradients(self, x: np.ndarray, bag: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self.forward(x, bag, len(y))
        error = (f["p"] - y) / len(y)
        dz = error[:, None] * w["c"]
        dh = f["a"][:, None] * dz[bag]
        da = (f["h"] * dz[bag]).sum(1)
        starts = np.searchsorted(bag, np.arange(len(y)))
        draw = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[bag])
        dt = draw[:, None] * w["w"] * f["g"] * (1 - f["t"] ** 2)
        dg = draw[:, None] * w["w"] * f["t"] * f["g"] * (1 - f["g"])
        dh += dt @ w["V"].T + dg @ w["U"].T
        return {
            "c": f["z"].T @ error,
            "b": error.sum(),
            "w": (f["t"] * f["g"]).T @ draw,
            "V": f["h"].T @ dt,
            "U": f["h"].T @ dg,
            "E": f["x"].T @ (dh * (1 - f["h"] ** 2)),
        }

    def score(self, features: np.ndarray) -> float:
        return float(self.forward(features, np.zeros(len(features), dtype=np.int64), 1)["p"][0])


def train(features: list[np.ndarray], labels: list[int], steps: int = 400, hidden: int = 16, seed: int = 5) -> AttentionModel:
    """Full-batch Adam; without any labelled document every score is 0.5."""
    rng = np.random.default_rng(seed)
    shapes = {"E": (N_FEATURES, hidden), "V": (hidden, 8), "U": (hidden, 8), "w": (8,), "c": (hidden,), "b": ()}
    weights = {k: rng.normal(0, 0.5 / max(1, s[0] if s else 1) ** 0.5, s) for k, s in shapes.items()}
    if not labels:
        weights |= {"c": np.zeros(hidden), "b": np.zeros(())}
        return AttentionModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), weights)
    x = np.concatenate(features).astype(np.float64)
    bag = np.repeat(np.arange(len(features)), [len(f) for f in features])
    y = np.asarray(labels, dtype=np.float64)
    model = AttentionModel(x.mean(0), x.std(0) + 0.02, weights)
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    for step in range(1, steps + 1):
        for k, d in model.gradients(x, bag, y).items():
            d = d + 1e-4 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * d
            second[k] = 0.99 * second[k] + 0.01 * d**2
            weights[k] = weights[k] - 0.02 * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
            )
    return model


def training_sample(docs: DataFrame, labels: DataFrame, target: str, most: int) -> tuple[list[np.ndarray], list[int]]:
    """Passage features and labels of at most ``most`` labelled documents, chosen by the hash of their id.

    A document that carries both labels teaches nothing and is left out.  So are those
    with which the passages would take more than ``TRAINING_BYTES``; no text is cut.
    """
    agreed = (
        labels.where(F.col(target).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(target).alias("label"), F.max(target).alias("most"))
        .where("label = most")
    )
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "label")
    fields = T.StructType([T.StructField("x", T.BinaryType())])
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    found = with_text_columns(texts, fields, lambda: lambda t: (document_features(t).tobytes(),))
    found = materialized(found.select("doc_id", "label", "x"), "training-passages")
    sizes = found.select("doc_id", F.length("x").alias("n")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    # Whole documents, as long as their passages fit.
    fitting, room = [], TRAINING_BYTES
    for r in sizes:
        if r["n"] <= room:
            fitting.append(r["doc_id"])
            room -= r["n"]
    rows = found.where(F.col("doc_id").isin(fitting)).orderBy("doc_id").collect()
    return [np.frombuffer(r["x"], np.float32).reshape(-1, N_FEATURES) for r in rows], [r["label"] for r in rows]


def fit(docs: DataFrame, labels: DataFrame, target: str = "quality", most: int = TRAINING_DOCS) -> AttentionModel:
    """Learn from all passages of at most ``most`` of the labelled documents."""
    return train(*training_sample(docs, labels, target, most))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, higher where label 1 is likelier.

    Reads the text alone, all of its passages.  Null and empty texts are scored as
    one empty passage; repeated rows get equal scores; an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        scorer = shared.value
        return lambda text: (scorer.score(document_features(text)),)

    return with_text_columns(docs, T.StructType([T.StructField("score", T.DoubleType())]), start)


def held_out() -> Column:
    """A third of all documents, by their id, is never learned from."""
    return F.coalesce(F.expr("crc32(cast(doc_id AS string)) % 3 = 1"), F.lit(False))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, with a third of them held out to judge the scores by."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, model: AttentionModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their own columns."""
    scored = score_quality(docs.select(F.struct("*").alias("__row"), "text"), model)
    return scored.where(F.col("score") >= least).select("__row.*")
