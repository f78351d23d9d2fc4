"""Filtering and searching single tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.tables import Tables


def browse(t: Tables, table: str, equals: dict | None = None, contains: dict | None = None,
           between: dict | None = None, order_by: list | None = None) -> DataFrame:
    """Filter, search and sort one table, as the management pages do.

    ``equals`` maps columns to a value or a list of values (exact match),
    ``contains`` maps text columns to a case-insensitive substring,
    ``between`` maps columns to a ``(low, high)`` pair (inclusive low,
    exclusive high; either may be None). NULL never matches a filter. Rows are
    sorted only by an ``order_by`` that is given.
    """
    df = t[table]
    for c, v in (equals or {}).items():
        df = df.where(F.col(c).isin(list(v)) if isinstance(v, (list, tuple, set)) else F.col(c) == v)
    for c, v in (contains or {}).items():
        df = df.where(F.contains(F.lower(F.col(c)), F.lit(str(v).lower())))
    for c, (low, high) in (between or {}).items():
        kind = df.schema[c].dataType.simpleString()
        if low is not None:
            df = df.where(F.col(c) >= F.lit(low).cast(kind))
        if high is not None:
            df = df.where(F.col(c) < F.lit(high).cast(kind))
    return df.orderBy(*order_by) if order_by else df
