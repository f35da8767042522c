"""Rule masks meet search keys by pieces of text: same result as testing every pair."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from worklog.operators import classify as cl

RULES = "rule_id long, summary_mask string, project string"
TAGS = "title_id long, tag_pos int, tag string, search_key string"


def like(mask):
    parts = {"%": ".*", "_": "."}
    return re.compile("".join(parts.get(c, re.escape(c)) for c in mask.lower()), re.DOTALL)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_random_masks_match_every_pair(spark, how):
    rng = random.Random(5)
    word = lambda n: "".join(rng.choice("abBé-\\ ") for _ in range(n))
    keys = [word(rng.randint(0, 9)) for _ in range(80)] + ["", "abc", "ABC-abc"]
    masks = [None, "", "%", "_", "%%", "___", "_%_", "abc", "%bc-%"]
    for key in keys[:60]:
        mask = "".join(rng.choice([c, c, c, c, "_", "%"]) for c in key)
        masks += [mask, f"%{mask}%"]
    tags = spark.createDataFrame([(i, 1, "t", k) for i, k in enumerate([*keys, keys[0]])], TAGS)
    rules = spark.createDataFrame([(i, m, f"p{i}") for i, m in enumerate(masks)], RULES)
    expected = set()
    for i, key in enumerate([*keys, keys[0]]):
        found = {(i, r) for r, m in enumerate(masks) if m is not None and like(m).fullmatch(key.lower())}
        expected |= found or ({(i, None)} if how == "left" else set())
    got = [(r["title_id"], r["rule_id"]) for r in cl.match_rules(tags, rules, how).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_many_rules_need_no_product_and_no_full_broadcast(spark):
    rules = spark.range(10_001).select(
        F.col("id").alias("rule_id"), F.format_string("%% - x%05d-%%", "id").alias("summary_mask"), F.lit("p").alias("project")
    )
    tags = spark.createDataFrame([(1, 1, "t", " - x00017-rest")], TAGS)
    found = cl.match_rules(tags, rules)
    assert [r["rule_id"] for r in found.collect()] == [17]
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()


def test_many_short_masks_match_every_pair(spark):
    rng = random.Random(9)
    letters = "abcdefghij-"
    masks = ["".join(rng.choice(letters + "%%__") for _ in range(rng.randint(1, 4))) for _ in range(10_000)]
    keys = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 5))) for _ in range(60)]
    tags = spark.createDataFrame([(i, 1, "t", k) for i, k in enumerate(keys)], TAGS)
    rules = spark.createDataFrame([(i, m, "p") for i, m in enumerate(masks)], RULES)
    patterns = [like(m) for m in masks]
    expected = {(i, r) for i, key in enumerate(keys) for r, p in enumerate(patterns) if p.fullmatch(key)}
    got = [(r["title_id"], r["rule_id"]) for r in cl.match_rules(tags, rules).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
