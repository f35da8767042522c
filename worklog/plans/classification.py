"""Ticket classification: which timesheet projects a ticket title belongs to.

Route: rules are validated first; titles are parsed (narrow), exploded into
tags (narrow), matched against the broadcast active rules, and the matches are
folded back into one label per title (an aggregation bounded by one title's
tags and matches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worklog.operators import classify as cl
from worklog.session import run_folder, use_utc
from worklog.sources import rules as rl
from worklog.sources.sinks import write_quarantine
from worklog.sources.tables import read_table

TOP_UNMAPPED_TAGS = 50


def loaded_rules(spark: SparkSession, root: str) -> DataFrame:
    return rl.load_project_rules(read_table(spark, root, "project_rules"))


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_titles")


def active(spark: SparkSession, root: str) -> DataFrame:
    return rl.active_rules(loaded_rules(spark, root))


def tags_of(spark: SparkSession, root: str) -> DataFrame:
    return cl.subject_tags(cl.parse_ticket_titles(titles(spark, root)))


def classification(spark: SparkSession, root: str) -> DataFrame:
    return cl.classify(titles(spark, root), active(spark, root))


# --- jobs ---------------------------------------------------------------------------


def project_rules_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Validate the rule seed: rejected rows are quarantined, valid rules written."""
    use_utc(spark)
    seed = read_table(spark, root, "project_rules")
    folder = run_folder(spark, "project_rules_load")
    write_quarantine(rl.rejected_project_rules(seed), f"{folder}/rejected")
    rl.load_project_rules(seed).write.mode("overwrite").parquet(f"{folder}/rules")
    return spark.read.parquet(f"{folder}/rules").select(*rl.RULE_COLUMNS)


def ticket_titles_parsed_job(spark: SparkSession, root: str) -> DataFrame:
    """Zero-padded ticket id and subject of every title."""
    use_utc(spark)
    return cl.parse_ticket_titles(titles(spark, root))


def ticket_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """Tags of every subject with the search key each is matched by."""
    use_utc(spark)
    return tags_of(spark, root)


def tag_rule_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Every (tag, active rule) whose mask fits the tag's search key."""
    use_utc(spark)
    m = cl.match_rules(tags_of(spark, root), active(spark, root))
    return m.select("title_id", "tag_pos", "rule_id", F.col("rule_project").alias("project"))


def ticket_projects_job(spark: SparkSession, root: str) -> DataFrame:
    """Each title's project label and number of matched tags."""
    use_utc(spark)
    c = classification(spark, root)
    return c.select("title_id", F.col("project").alias("label"), "matched_tags")


def ticket_classification_job(spark: SparkSession, root: str) -> DataFrame:
    """Padded id, subject, project label and matched tags of every title."""
    use_utc(spark)
    return classification(spark, root)


def mapped_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    """Titles whose whole label is not the unknown marker."""
    use_utc(spark)
    return classification(spark, root).where(F.col("project") != cl.UNKNOWN_PROJECT)


def ticket_headers_job(spark: SparkSession, root: str) -> DataFrame:
    """The journal header block of every title."""
    use_utc(spark)
    return cl.render_headers(classification(spark, root))


def rule_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted rule: tag matches, titles and tickets it matches (0 for inactive rules)."""
    use_utc(spark)
    rules = loaded_rules(spark, root)
    parsed = cl.parse_ticket_titles(titles(spark, root))
    tags = cl.subject_tags(parsed)
    matches = cl.match_rules(tags, rl.active_rules(rules)).join(
        parsed.select("title_id", "ticket_id"), "title_id", "inner"
    )
    usage = matches.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("tag_matches"),
        F.countDistinct("title_id").alias("titles"),
        F.countDistinct("ticket_id").alias("tickets"),
    )
    out = rules.select("rule_id", "summary_mask", "active").join(usage, "rule_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "rule_id",
        "summary_mask",
        "active",
        F.coalesce("tag_matches", zero).alias("tag_matches"),
        F.coalesce("titles", zero).alias("titles"),
        F.coalesce("tickets", zero).alias("tickets"),
        (F.coalesce("tag_matches", zero) == 0).alias("unused"),
    )


def unmapped_tag_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The 50 most frequent normalized tags that no active rule maps to a project."""
    use_utc(spark)
    joined = cl.match_rules(tags_of(spark, root), active(spark, root), "left")
    # A rule without a project, such as a catch-all mask, maps nothing.
    maps = F.count(F.when(F.col("rule_project") != "", 1))
    unmatched = joined.groupBy("title_id", "tag_pos", "tag").agg(maps.alias("_m")).where(F.col("_m") == 0)
    norm = unmatched.select("title_id", F.lower(F.trim(F.col("tag"))).alias("tag")).where(F.col("tag") != "")
    counts = norm.groupBy("tag").agg(F.countDistinct("title_id").alias("titles"))
    top = counts.orderBy(F.desc("titles"), F.asc("tag")).limit(TOP_UNMAPPED_TAGS)
    # The ranking window runs over at most 50 rows after the global top-k.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("titles"), F.asc("tag"))).alias("rank"), "tag", "titles"
    )


def ticket_title_drift(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose titles disagree: more than one project label or tag set.

    Per padded ticket id with at least two titles: titles, distinct labels,
    distinct tag sets (tags trimmed and lower-cased, in title order), the
    labels in binary order joined with ' | ', and the first and last capture
    time.  Only tickets with more than one label or more than one tag set are
    reported.  Labels are folded per ticket with ``collect_set``, whose size is
    bounded by the distinct labels, not by the number of titles.
    """
    t = titles(spark, root)
    classified = cl.classify(t, active(spark, root))
    tags = cl.subject_tags(cl.parse_ticket_titles(t))
    tag_sets = tags.groupBy("title_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("tag_pos", F.lower(F.trim("tag")).alias("t")))),
                lambda x: x["t"],
            ),
            ",",
        ).alias("tag_set")
    )
    rows = (
        classified.join(t.select("title_id", "captured_at"), "title_id")
        .join(tag_sets, "title_id", "left")
        .withColumn("tag_set", F.coalesce("tag_set", F.lit("")))
    )
    per_ticket = rows.groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("titles"),
        F.array_sort(F.collect_set("project")).alias("_labels"),
        F.countDistinct("tag_set").alias("tag_sets"),
        F.min("captured_at").alias("first_captured"),
        F.max("captured_at").alias("last_captured"),
    )
    drift = per_ticket.where(
        (F.col("titles") > 1) & ((F.size("_labels") > 1) | (F.col("tag_sets") > 1))
    )
    return drift.select(
        "ticket_id",
        "titles",
        F.size("_labels").cast("bigint").alias("labels"),
        "tag_sets",
        F.array_join("_labels", " | ").alias("label_list"),
        "first_captured",
        "last_captured",
    )


def ticket_title_drift_job(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose titles carry more than one project label or tag set."""
    use_utc(spark)
    return ticket_title_drift(spark, root)
