"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "log_conversions",
    "log_attributables",
    "log_attributions",
    "attribution_touches",
    "sites",
    "publishers",
    "campaigns",
    "site_events",
    "countries",
    "regions",
    "postal_codes",
    "report_ranges",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, sql: str, root: str, ordered_cols: bool = True) -> int:
    """Spark rows equal DuckDB rows as multisets (floats to 6 decimals); returns the count."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, duck = duckdb_rows(sql, root)
    if ordered_cols:
        assert list(df.columns) == cols, (df.columns, cols)
    a, b = normalise(spark_rows), normalise(duck)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"rows differ: spark {len(a)} duckdb {len(b)}\nonly spark: {only_spark}\nonly duckdb: {only_duck}"
        )
    return len(a)
