"""Planted documents through every stage of the pipeline.  All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from text_tables import SCHEMA, sentence


def run(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(41)
    good = lambda words: "\n".join(sentence(rng, 12) for _ in range(words // 12))
    bad = lambda: " ".join("$$$ CLICK!!! ###" for _ in range(40))
    docs = [(i, good(120), "en", f"s{i}", 0) for i in range(120)]
    docs += [(200 + i, bad() + str(i), "en", "spam", 0) for i in range(60)]
    labels = [(i, 1, 0) for i in range(60)] + [(200 + i, 0, 0) for i in range(60)]
    exam = sentence(rng, 30)
    passage = "\n".join(sentence(rng, 12) for _ in range(6))
    extra = {
        300: docs[3][1],
        301: good(120) + "\n" + exam + "\n" + good(60),
        302: good(120) + "\n" + passage + "\n" + good(60),
        303: good(120) + "\n" + passage + "\n" + good(60),
        304: good(60_000),
    }
    docs += [(i, text, "en", f"x{i}", 0) for i, text in extra.items()]
    docs += [(None, good(120), None, None, None), (None, docs[5][1], None, None, None), (400, None, None, None, None), (401, "", "", "", 0)]
    return docs, labels, [(1, exam), (2, None)], passage


def test_planted_documents(spark, scratch_dir, planted):
    docs, labels, benchmark, passage = planted
    pieces: dict[int | None, list] = {}
    for r in run(spark, scratch_dir, docs, labels, benchmark).collect():
        assert r["n_words"] <= 1024
        for doc_id, first, text in zip(r["doc_ids"], r["first_words"], r["texts"], strict=True):
            pieces.setdefault(doc_id, []).append((first, text))
    text_of = {d[0]: d[1] for d in docs}
    whole = lambda i: "".join(t for _, t in sorted(pieces[i]))
    # Clean documents stay as they are, however long; of copies, the one with the smallest id.
    assert all(whole(i) == text_of[i] for i in [*range(120), 302, 304])
    assert not {200 + i for i in range(60)} & pieces.keys()
    assert not {300, 301} & pieces.keys()
    assert 303 in pieces and not any(line in whole(303) for line in passage.split("\n"))
    assert len(pieces[None]) == 1


def test_empty_tables(spark, scratch_dir):
    assert run(spark, scratch_dir, [], [], []).count() == 0
