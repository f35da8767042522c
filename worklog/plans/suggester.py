"""Suggests a timesheet project for new bookings and for titles that no rule maps.

It learns from earlier bookings what each feature of a title tells: its tags, its words
and its pairs of neighbouring words, which also hold the names of customers.  Most of a
title's features say little, and one says nearly all.  So a title gets the project of its
most telling feature alone, the one with the largest share

    bookings with the feature on its most frequent project / (bookings with it + DOUBT)

instead of a sum over all of them, by which many weak hints would outvote a customer's name.

Features are counted and compared by grouped aggregations and one join; only the most
frequent project, for titles without a known feature, comes back to Spark's driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklog.operators.bookings import booked_on_projects, words_of
from worklog.operators.classify import EN_DASH, LABEL_SEPARATOR, UNKNOWN_PROJECT
from worklog.operators.sizing import small_side
from worklog.plans import classification as cls
from worklog.session import run_folder, use_utc
from worklog.sources.tables import read_table

#: Bookings from this time on are suggested for, not learned from.
LEARNED_BEFORE = dt.datetime(2024, 5, 1)
#: Counts against features that few bookings have.
DOUBT = 2
#: The ticket id at the start of a title.
TICKET_HEAD = r"^[^1-9]*+[0-9]++ *[:-] *"


def title_features(titles: DataFrame) -> DataFrame:
    """(key, feature): the tags, words and pairs of words of each title (key, title)."""
    text = F.regexp_replace(F.replace(F.coalesce("title", F.lit("")), F.lit(EN_DASH), F.lit("-")), TICKET_HEAD, "")
    parts = titles.select("key", F.split(text, "-", 2).alias("parts"))
    parts = parts.select(
        "key",
        F.filter(F.transform(F.split(F.col("parts")[0], ","), lambda t: F.lower(F.trim(t))), lambda t: t != "").alias("tags"),
        words_of(F.element_at("parts", -1)).alias("words"),
    )
    named = lambda kind, values: F.transform(values, lambda v: F.concat(F.lit(kind + ":"), v))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    features = F.concat(
        named("word", F.col("words")),
        # The last word has no neighbour.
        named("pair", F.filter(pairs, lambda p: p.isNotNull())),
        named("tag", F.col("tags")),
        named("first tag", F.slice("tags", 1, 1)),
    )
    return parts.select("key", F.explode(F.array_distinct(features)).alias("feature"))


def telling_features(learned: DataFrame) -> DataFrame:
    """(feature, share, project): what each feature of the bookings (key, title, project) speaks for."""
    counts = title_features(learned.select(F.struct("key", "project").alias("key"), "title"))
    counts = counts.groupBy("feature", "key.project").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("feature").agg(F.sum("n").alias("all"), F.max(F.struct("n", "project")).alias("top"))
    return best.select("feature", (F.col("top.n") / (F.col("all") + DOUBT)).alias("share"), "top.project")


def suggest(titles: DataFrame, bookings: DataFrame) -> DataFrame:
    """``titles`` (key, title) with the ``project`` that earlier ``bookings`` speak for.

    Titles that share no feature with a booking, empty and missing ones among them, get
    the most frequent project; without any booking on a project all get NULL.
    """
    learned = booked_on_projects(bookings)
    # One spelling stands for all that differ in case or in spaces around them.
    spellings = learned.groupBy("project_key").agg(F.min("project").alias("project"), F.count(F.lit(1)).alias("n"))
    learned = learned.drop("project").join(small_side(spellings.drop("n")), "project_key")
    learned = learned.select(F.col("booking_id").alias("key"), "title", "project")
    frequent = spellings.orderBy(F.desc("n"), "project").first()
    found = title_features(titles).join(telling_features(learned), "feature")
    found = found.groupBy("key").agg(F.max(F.struct("share", "project")).alias("best"))
    other = F.lit(frequent["project"] if frequent else None).cast("string")
    return titles.join(found, "key", "left").select(*titles.columns, F.coalesce("best.project", other).alias("project"))


def accuracy(suggested: DataFrame, bookings: DataFrame) -> DataFrame:
    """One row: ``bookings`` on a project that have a suggestion (source, id, project), and how many it meets."""
    booked = booked_on_projects(bookings).select(F.col("booking_id").alias("id"), "project_key")
    met = F.lower(F.col("project")) == F.col("project_key")
    both = suggested.where("source = 'booking'").join(booked, "id")
    counted = both.agg(F.count(F.lit(1)).alias("bookings"), F.count_if(met).alias("correct"))
    return counted.withColumn("accuracy", F.try_divide("correct", "bookings"))


def unmapped_titles(spark: SparkSession, root: str) -> DataFrame:
    """Ticket titles to which the rules give no project."""
    items = F.split("project", LABEL_SEPARATOR)
    unmapped = cls.classification(spark, root).where(F.forall(items, lambda i: i.isin("", UNKNOWN_PROJECT)))
    return cls.titles(spark, root).join(unmapped.select("title_id"), "title_id", "left_semi")


def ticket_project_suggester_job(spark: SparkSession, root: str) -> DataFrame:
    """Suggested projects for bookings since May 2024 and for unmapped titles.

    The accuracy on those bookings is written next to the suggestions.
    """
    use_utc(spark)
    folder = run_folder(spark, "ticket_project_suggester")
    bookings = read_table(spark, root, "booked_titles")
    earlier = F.col("booked_at") < F.lit(LEARNED_BEFORE)
    later = bookings.where(~earlier)
    key = lambda source, number: F.struct(F.lit(source).alias("source"), F.col(number).alias("id")).alias("key")
    titles = later.select(key("booking", "booking_id"), "title").unionByName(
        unmapped_titles(spark, root).select(key("title", "title_id"), "title")
    )
    suggest(titles, bookings.where(earlier)).select("key.*", "project").write.parquet(f"{folder}/suggestions")
    suggested = spark.read.parquet(f"{folder}/suggestions")
    accuracy(suggested, later).write.json(f"{folder}/accuracy")
    return suggested
