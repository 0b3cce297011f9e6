"""Compare a Spark result with the rows of a reference SQL query run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["contracts", "keyword_mapping", "user_registrations", "monthly_views",
              "log_content", "log_search", "contract_updates", "pages"]


def duck_rows(root: str, sql: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    if tables is None:
        from pathlib import Path
        tables = sorted(p.name[:-len(".parquet")] for p in Path(root).glob("*.parquet"))
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str, tables=None):
    """Multiset equality of the Spark rows and the reference rows, by column name."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql, tables)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    left = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    right = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_spark = left - right
    only_ref = right - left
    assert not only_spark and not only_ref, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_ref.values())} rows only in reference, e.g. {list(only_ref)[:3]}")
    return len(s_rows)
