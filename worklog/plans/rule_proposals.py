"""Proposes rules that map titles to projects, from how people booked earlier tickets.

Every word of an earlier booking's subject is tried as the mask ``%word%``.  It is
proposed when nearly all titles that it fits were booked on one project; later bookings
show how well it would have labelled them.

A mask of one word fits a search key when one of the key's words contains it.  So masks
are matched to the vocabulary, once for each word, and not to every title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.operators import classify as cl
from worklog.operators.bookings import booked_on_projects, words_of
from worklog.plans.suggester import LEARNED_BEFORE
from worklog.session import run_folder, use_utc
from worklog.sources.tables import read_table

MIN_TITLES = 5
MIN_PERCENT = 90
#: Proposed rules wait for somebody to activate them.
PROPOSED = "I"


def propose_rules(
    earlier: DataFrame, later: DataFrame, rules: DataFrame, min_titles: int = MIN_TITLES, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """(summary_mask, project, titles, correct, later_titles, later_correct) of masks that ``rules`` lacks.

    A mask fits at least ``min_titles`` of the ``earlier`` bookings, at least
    ``min_percent`` of them on ``project``.
    """
    bookings = earlier.withColumn("early", F.lit(True)).unionByName(later.withColumn("early", F.lit(False)))
    # What the counts need travels along in place of the title's id.
    booking = F.struct("booking_id", "project_key", "project", "early").alias("title_id")
    parsed = cl.parse_ticket_titles(booked_on_projects(bookings).select(booking, "title"))

    subjects = parsed.where("title_id.early").select(F.explode(words_of(F.col("subject"))).alias("word")).distinct()
    masks = subjects.select(F.concat(F.lit("%"), "word", F.lit("%")).alias("summary_mask"))
    masks = masks.join(rules.select("summary_mask"), "summary_mask", "left_anti")

    words = cl.subject_tags(parsed).select(
        F.col("title_id").alias("booking"), F.explode(F.array_distinct(words_of(F.col("search_key")))).alias("search_key")
    )
    tried = masks.select(F.col("summary_mask").alias("rule_id"), F.lit("").alias("project"), "summary_mask")
    fitting = cl.match_rules(words.select("search_key").distinct(), tried)
    fits = words.join(fitting, "search_key").select(F.col("rule_id").alias("summary_mask"), "booking").distinct()

    early = F.col("booking.early")
    by_project = fits.groupBy("summary_mask", "booking.project_key").agg(
        F.count_if(early).alias("correct"),
        F.count_if(~early).alias("later_correct"),
        F.min(F.when(early, F.col("booking.project"))).alias("project"),
    )
    counted = by_project.groupBy("summary_mask").agg(
        F.sum("correct").alias("titles"),
        F.sum("later_correct").alias("later_titles"),
        F.max(F.struct("correct", "later_correct", "project")).alias("top"),
    )
    sure = counted.where((F.col("titles") >= min_titles) & (100 * F.col("top.correct") >= min_percent * F.col("titles")))
    return sure.select("summary_mask", "top.project", "titles", "top.correct", "later_titles", "top.later_correct")


def as_rules(proposals: DataFrame, rules: DataFrame) -> DataFrame:
    """Proposals as rows for the table of ``rules``, with ids above those in use."""
    used = rules.agg(F.max("rule_id")).first()[0] or 0
    never = F.lit(None).cast("timestamp")
    return proposals.select(
        (F.monotonically_increasing_id() + used + 1).alias("rule_id"),
        "summary_mask",
        "project",
        F.lit(PROPOSED).alias("status"),
        never.alias("created_at"),
        never.alias("modified_at"),
    )


def project_rule_proposals_job(spark: SparkSession, root: str) -> DataFrame:
    """Proposed rules with their record on earlier and later bookings; also written as rows of the rule table."""
    use_utc(spark)
    folder = run_folder(spark, "project_rule_proposals")
    bookings, rules = read_table(spark, root, "booked_titles"), read_table(spark, root, "project_rules")
    earlier = F.col("booked_at") < F.lit(LEARNED_BEFORE)
    propose_rules(bookings.where(earlier), bookings.where(~earlier), rules).write.parquet(f"{folder}/proposals")
    proposals = spark.read.parquet(f"{folder}/proposals")
    as_rules(proposals, rules).write.parquet(f"{folder}/rules")
    return proposals
