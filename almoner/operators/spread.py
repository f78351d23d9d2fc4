"""Dealing the rows of a large table out to tasks of bounded size.

A sign-up is one of few for its volunteer and event. Grouping by both shrinks nothing before
the shuffle, so the groups of a whole file split, or of one of a fixed number of shuffle
partitions, would fill a task's memory. Rows dealt out here are grouped after they moved, and
the number of tasks follows the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of a task for up to MANY tasks, and beyond.
FEW_ROWS, MANY_ROWS = 100_000, 2_000_000
# Spark writes shuffle files for this many tasks without collecting their rows in memory.
MANY = 200


def task_count(rows: int) -> int:
    return max(1, min(MANY, -(-rows // FEW_ROWS)), -(-rows // MANY_ROWS))


def deal(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, of at most about ``rows`` rows, with equal values of ``key`` in one task. Groups
    and joins by this key, or by this and others, need no further shuffle."""
    return df.repartition(task_count(rows), key)
