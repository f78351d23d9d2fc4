"""Requested keys for the keyed metrics.

The original routines answer one id at a time; here every metric answers a set
of ids in one job. ``ids`` may be omitted (every stored key), a Python list, or
a one-column DataFrame of ids.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.sources.tables import Tables

IdSet = Iterable[int] | DataFrame | None


def requested(t: Tables, ids: IdSet, table: str, key: str) -> DataFrame:
    """Distinct requested ids as a one-column DataFrame named ``key``."""
    if ids is None:
        return t[table].select(key).distinct()
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(key)).distinct()
    rows = [(int(i),) for i in ids]
    return t.spark.createDataFrame(rows, f"{key} bigint").distinct()
