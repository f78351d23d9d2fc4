"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("ngo", "staff", "volunteer", "donor", "projects", "donation", "ngo_events", "event_tasks",
          "event_volunteers", "expenses", "donation_intake", "signup_requests", "event_plans")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, int) and not isinstance(v, bool):
        return Decimal(v)
    if isinstance(v, Decimal):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_norm(x) if not isinstance(x, Decimal) else Decimal(x).normalize() for x in r)] += 1
    return out


def diff(spark_rows, spark_cols, duck_rows, duck_cols, limit: int = 5) -> str:
    """Empty when both sides hold the same multiset of rows (columns by name)."""
    missing = [c for c in spark_cols if c not in duck_cols]
    if missing:
        return f"columns missing on the DuckDB side: {missing}"
    idx = [duck_cols.index(c) for c in spark_cols]
    duck = [tuple(r[i] for i in idx) for r in duck_rows]
    a, b = normalized(spark_rows), normalized(duck)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")


__all__ = ["duckdb_rows", "diff", "dt"]
