"""Compare a Spark result with the same report stated in SQL and run on DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    spark = df.sparkSession
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, folder: str, sql: str) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    a = sorted((tuple(_norm(v) for v in r) for r in srows), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in drows), key=repr)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark {x}\n sql   {y}"
    return len(a)
