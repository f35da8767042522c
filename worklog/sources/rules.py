"""Title-to-project rules: defaults and the rule table's constraints.

Rules are taken in ``rule_id`` order.  A row is rejected when its mask or
project is NULL, or when an earlier accepted row has the identical mask.
Accepted rows get status 'A' when theirs is NULL (other values stay as given,
so 'a' is not active) and the load time when ``created_at`` is NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACTIVE = "A"
REASON_NULL_MASK = "null_mask"
REASON_NULL_PROJECT = "null_project"
REASON_REPEATED_MASK = "repeated_mask"

RULE_COLUMNS = ["rule_id", "summary_mask", "project", "status", "active", "created_at", "modified_at"]


def _checked(rules: DataFrame) -> DataFrame:
    """Add ``reason``: the first constraint a row breaks, NULL when accepted."""
    well_formed = F.col("summary_mask").isNotNull() & F.col("project").isNotNull()
    w = Window.partitionBy("summary_mask").orderBy("rule_id")
    first_valid = F.min(F.when(well_formed, F.col("rule_id"))).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rules.withColumn(
        "reason",
        F.when(F.col("summary_mask").isNull(), F.lit(REASON_NULL_MASK))
        .when(F.col("project").isNull(), F.lit(REASON_NULL_PROJECT))
        .when(F.col("rule_id") != first_valid, F.lit(REASON_REPEATED_MASK)),
    )


def load_project_rules(rules: DataFrame, load_time: dt.datetime | Column | None = None) -> DataFrame:
    """Accepted rules with defaults applied and an ``active`` flag."""
    now = F.current_timestamp() if load_time is None else (
        load_time if isinstance(load_time, Column) else F.lit(load_time).cast("timestamp")
    )
    ok = _checked(rules).where(F.col("reason").isNull())
    status = F.coalesce(F.col("status"), F.lit(ACTIVE))
    return ok.select(
        "rule_id",
        "summary_mask",
        "project",
        status.alias("status"),
        (status == ACTIVE).alias("active"),
        F.coalesce(F.col("created_at"), now).alias("created_at"),
        "modified_at",
    )


def rejected_project_rules(rules: DataFrame) -> DataFrame:
    """Rejected rows with the constraint they break."""
    return _checked(rules).where(F.col("reason").isNotNull())


def active_rules(loaded: DataFrame) -> DataFrame:
    return loaded.where(F.col("active")).select("rule_id", "summary_mask", "project")
