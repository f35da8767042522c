"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

from worklog.sources.tables import SCHEMAS, table_path


def duckdb_rows(root: str, sql: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables or SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return json.dumps(v, sort_keys=True, default=str)
    return v


def as_multiset(rows, cols):
    return Counter(tuple(norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in rows)


def assert_same(spark_df, root: str, sql: str, columns=None):
    cols, expected = duckdb_rows(root, sql)
    columns = columns or cols
    got_rows = [r.asDict() for r in spark_df.select(*columns).collect()]
    got = Counter(tuple(norm(r[c]) for c in columns) for r in got_rows)
    exp = Counter(tuple(norm(r[cols.index(c)]) for c in columns) for r in expected)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra of {sum(exp.values())}; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return sum(exp.values())
