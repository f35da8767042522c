"""Projects suggested for titles, and rules proposed, from earlier bookings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from worklog.plans import rule_proposals as rp
from worklog.plans import suggester as sg
from worklog.sources.rules import rejected_project_rules
from worklog.sources.tables import SCHEMAS, read_table

from data_folders import data_dir

KEYED = "key long, title string"


def bookings(spark, *rows):
    """Made-up bookings (title, project), all of one day."""
    day = dt.datetime(2024, 1, 2)
    return spark.createDataFrame([(i, "ann", *r, day) for i, r in enumerate(rows)], SCHEMAS["booked_titles"])


@pytest.mark.parametrize("folder", ["sf0.1", "sf0.001", "odd"])
def test_accuracy_on_later_bookings(spark, folder):
    root = data_dir(folder)
    suggested = sg.ticket_project_suggester_job(spark, root)
    later = read_table(spark, root, "booked_titles").where(F.col("booked_at") >= F.lit(sg.LEARNED_BEFORE))
    row = sg.accuracy(suggested, later).first()
    assert row.bookings > 100 and row.accuracy >= 0.75
    assert suggested.where("source = 'booking'").count() == later.count()
    assert suggested.select("source", "id").distinct().count() == suggested.count()
    assert suggested.where("project IS NULL").count() == 0


def test_most_telling_feature_decides(spark):
    earlier = bookings(
        spark,
        *[("0000012: API - Fix login page for Ostor", "Billing ")] * 6,
        *[("0000013: API - Fix login page", "infra"), ("0000014: API - Fix rate table", "Infra")] * 4,
        ("0000015: HR - Fix mail", None),
        ("0000016: HR - Fix mail", "  "),
        (None, "Infra"),
    )
    titles = spark.createDataFrame(
        [
            (1, "0000020: API - Fix rate table for ostor"),
            (2, "M0000021 – API - Tune login page"),
            (3, "0000022: HR - Move mail"),
            (4, ""),
            (5, None),
        ],
        KEYED,
    )
    got = {r.key: r.project for r in sg.suggest(titles, earlier).collect()}
    assert got == {1: "Billing", 2: "Infra", 3: "Infra", 4: "Infra", 5: "Infra"}
    nothing = sg.suggest(titles, earlier.where("project IS NULL"))
    assert [r.project for r in nothing.collect()] == [None] * 5


def test_proposals_are_rules_that_load(spark):
    root = data_dir("sf0.01")
    rules = read_table(spark, root, "project_rules")
    proposed = rp.as_rules(rp.project_rule_proposals_job(spark, root), rules)
    assert proposed.count() > 0
    rejected = rejected_project_rules(rules.unionByName(proposed)).select("rule_id").collect()
    assert not {r.rule_id for r in rejected} & {r.rule_id for r in proposed.collect()}
    assert proposed.join(rules, "rule_id").count() == 0


def test_masks_fit_parts_of_words_too(spark):
    """'mail' also fits 'mailbox', which speaks for another project; short words count like long ones."""
    earlier = bookings(
        spark,
        *[("0000012: HR - x mail", "Ops")] * 5,
        *[("0000013: HR - mailbox", "ops ")] * 5,
        *[("0000014: HR - Mailrelay", "Infra")] * 2,
        *[("0000015: - x mail", "Infra")] * 9,
    )
    rules = spark.createDataFrame([(1, "%mailbox%")], "rule_id long, summary_mask string")
    got = {r.summary_mask: r[1:] for r in rp.propose_rules(earlier, earlier.limit(0), rules, min_percent=80).collect()}
    # A subject that starts with a dash has no tag, and so no search key.
    assert got == {"%mail%": ("Ops", 12, 10, 0, 0), "%x%": ("Ops", 10, 10, 0, 0), "%hr%": ("Ops", 12, 10, 0, 0)}
