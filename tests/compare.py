"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import collections
import datetime as _dt
import decimal
import math


def norm(v, digits: int = 9):
    """A hashable, engine-neutral form of a value; floats compared to ``digits`` significant digits."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, int):
        return v
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    cols = df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duckdb(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def diff(a: list[tuple], b: list[tuple]) -> tuple[collections.Counter, collections.Counter]:
    ca, cb = collections.Counter(a), collections.Counter(b)
    return ca - cb, cb - ca


def duckdb_with_tables(data_dir: str, names=("quotes", "feed_bodies", "price_history", "stg_prices")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con
