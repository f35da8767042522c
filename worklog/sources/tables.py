"""Declared schemas of the source tables and a reader that never infers types.

Every table is stored as ``<root>/<name>.parquet``.  Reading with an explicit
schema keeps types stable when a file is missing columns or the writer changed
its types, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tracker_users": _schema(("id", LONG), ("username", STR), ("realname", STR)),
    "tracker_projects": _schema(("id", LONG), ("name", STR)),
    "issue_statuses": _schema(("status_id", INT), ("status_name", STR)),
    "issues": _schema(
        ("id", LONG),
        ("project_id", LONG),
        ("handler_id", LONG),
        ("reporter_id", LONG),
        ("status", INT),
        ("summary", STR),
        ("date_submitted", LONG),
        ("last_updated", LONG),
    ),
    "bugnotes": _schema(
        ("id", LONG),
        ("bug_id", LONG),
        ("reporter_id", LONG),
        ("bugnote_text_id", LONG),
        ("note_type", INT),
        ("date_submitted", LONG),
        ("note_attr", STR),
    ),
    "bugnote_texts": _schema(("id", LONG), ("note", STR)),
    "journal_files": _schema(
        ("path", STR),
        ("author", STR),
        ("file_name", STR),
        ("body", STR),
        ("modified_at", TS),
    ),
    "task_files": _schema(("path", STR), ("author", STR), ("exported_at", TS), ("xml", STR)),
    "ticket_titles": _schema(("title_id", LONG), ("title", STR), ("captured_at", TS)),
    "project_rules": _schema(
        ("rule_id", LONG),
        ("summary_mask", STR),
        ("project", STR),
        ("status", STR),
        ("created_at", TS),
        ("modified_at", TS),
    ),
    "booked_titles": _schema(
        ("booking_id", LONG), ("author", STR), ("title", STR), ("project", STR), ("booked_at", TS)
    ),
    "issue_history": _schema(
        ("id", LONG), ("bug_id", LONG), ("user_id", LONG), ("status", INT), ("handler_id", LONG), ("changed_at", LONG)
    ),
}

TRACKER_TABLES = (
    "tracker_users",
    "tracker_projects",
    "issue_statuses",
    "issues",
    "bugnotes",
    "bugnote_texts",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tracker:
    """The six tracker tables of one export, read lazily with declared schemas.

    ``notes`` replaces the stored note table, e.g. by a note store fed by a
    stream; ``frames`` supplies any table as a DataFrame (e.g. read over JDBC)
    instead of a Parquet file under ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        notes: DataFrame | None = None,
        frames: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        if notes is not None:
            self._frames["bugnotes"] = notes

    def _t(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return read_table(self.spark, self.root, name)

    @property
    def users(self) -> DataFrame:
        return self._t("tracker_users")

    @property
    def projects(self) -> DataFrame:
        return self._t("tracker_projects")

    @property
    def statuses(self) -> DataFrame:
        return self._t("issue_statuses")

    @property
    def issues(self) -> DataFrame:
        return self._t("issues")

    @property
    def notes(self) -> DataFrame:
        return self._t("bugnotes")

    @property
    def texts(self) -> DataFrame:
        return self._t("bugnote_texts")
