"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
import re
from pathlib import Path

import duckdb

def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{table}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, root: str, sql: str) -> None:
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.select(*cols).collect()
    a, b = normalized(got), normalized(expected)
    if a != b:
        only_spark = [r for r in a if r not in b][:5]
        only_sql = [r for r in b if r not in a][:5]
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} SQL rows\nonly in Spark: {only_spark}\nonly in SQL: {only_sql}")


_WINDOW_LITERAL = re.compile(r"TIMESTAMPTZ '(2026-\d{2}-\d{2}) 00:00:00\+00'")


def shift_window_sql(sql: str, back_days: int) -> str:
    """Move every default-window time literal of a statement ``back_days`` earlier.

    The statements are written for ``as_of`` 2026-07-01; this gives the same
    statement for ``as_of`` = 2026-07-01 minus ``back_days``.
    """
    def move(m: re.Match) -> str:
        day = dt.date.fromisoformat(m.group(1)) - dt.timedelta(days=back_days)
        return f"TIMESTAMPTZ '{day.isoformat()} 00:00:00+00'"
    return _WINDOW_LITERAL.sub(move, sql)
