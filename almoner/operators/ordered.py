"""Running totals and ranks over a global order, without a single-partition window.

A window with an ORDER BY but no PARTITION BY (or with a hot partition key)
makes Spark move every row into one task. The helpers here get the same exact
answer in parallel:

1. range-partition the rows on (partition keys, order) into ``buckets`` ranges,
   so every range holds consecutive keys, and store them in the shared folder:
   Spark samples the bounds anew in every plan, and steps 2 and 3 need the same;
2. run the window inside each range;
3. total each range and add, to every row, the totals of all earlier ranges of
   the same partition key (a table of at most ``keys + buckets`` rows).

Ranks and dense ranks are running counts over the distinct order values, so
tied rows are counted before the window and share their value by a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.plans.workspace import new_run_dir, write_table

_BUCKET = "_range_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running(df: DataFrame, value: str, order: Sequence[Column], out: str,
            partition_by: Sequence[str] = (), inclusive: bool = True, how: str = "sum",
            buckets: int | None = None) -> DataFrame:
    """Add ``out``: ``how`` ("sum" or "max") of ``value`` over the rows that come
    before each row in ``order`` (and the row itself if ``inclusive``), within
    ``partition_by``. ``order`` must be a total order within a partition.
    Rows with nothing before them get 0 for a sum and NULL for a max.
    """
    parts = list(partition_by)
    agg = F.sum if how == "sum" else F.max
    n = _bucket_count(df, buckets)
    ranged = (df.repartitionByRange(n, *[F.col(p).asc_nulls_last() for p in parts], *order)
              .withColumn(_BUCKET, F.spark_partition_id()))
    ranged = write_table(ranged, new_run_dir(df.sparkSession, "ranges"))
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(_BUCKET, *parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = ranged.withColumn("_local", agg(value).over(local_w))

    totals = ranged.groupBy(_BUCKET, *parts).agg(agg(value).alias("_bucket_total"))
    before_w = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    keys = [_BUCKET] + parts
    offsets = totals.select(*[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
                            agg("_bucket_total").over(before_w).alias("_offset"))
    if not parts:
        # At most `buckets` rows: a bounded broadcast.
        offsets = F.broadcast(offsets)
    cond = [F.col(k).eqNullSafe(F.col(f"_o{i}")) for i, k in enumerate(keys)]
    joined = local.join(offsets, cond, "left").drop(*[f"_o{i}" for i in range(len(keys))])
    if how == "sum":
        result = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
        result = result.cast(df.schema[value].dataType) if _is_decimal(df, value) else result
    else:
        result = F.greatest(F.col("_local"), F.col("_offset"))
    return joined.withColumn(out, result).drop("_local", "_offset", _BUCKET)


def _is_decimal(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() == "decimal"


def rank_desc(df: DataFrame, value: str, out: str, partition_by: Sequence[str] = (),
              dense: bool = False, nulls_first: bool = True, buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + rows (``dense``: distinct values) of the same partition
    with a larger ``value``. NULL counts as larger than every number when
    ``nulls_first``, else as smaller. Ties share a rank."""
    order = F.col(value).desc_nulls_first() if nulls_first else F.col(value).desc_nulls_last()
    return _rank(df, value, out, partition_by, order, dense, buckets)


def rank_asc(df: DataFrame, value: str, out: str, partition_by: Sequence[str] = (),
             dense: bool = False, nulls_last: bool = True, buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + rows of the same partition with a smaller ``value``
    (NULL is larger than every number when ``nulls_last``)."""
    order = F.col(value).asc_nulls_last() if nulls_last else F.col(value).asc_nulls_first()
    return _rank(df, value, out, partition_by, order, dense, buckets)


def _rank(df: DataFrame, value: str, out: str, partition_by: Sequence[str], order: Column,
          dense: bool, buckets: int | None) -> DataFrame:
    parts = list(partition_by)
    keys = parts + [value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    if dense:
        counts = counts.withColumn("_rows", F.lit(1).cast("bigint"))
    before = running(counts, "_rows", [order], "_before", partition_by=parts,
                     inclusive=False, buckets=buckets)
    ranks = before.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                          (F.col("_before") + 1).cast("int").alias(out))
    cond = [F.col(k).eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate(keys)]
    return df.join(ranks, cond, "left").drop(*[f"_r{i}" for i in range(len(keys))])
