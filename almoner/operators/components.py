"""Connected components of a graph of links, by contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.plans.workspace import new_run_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (bigint columns ``a`` and ``b``),
    where ``component`` is the smallest node that links lead to.

    Every round points each node's larger neighbours, then its smaller ones, to the
    smallest node next to it, until only stars are left: a number of rounds that grows
    with the logarithm of the longest chain. A node with very many links is only ever
    one side of joins and aggregates. Rounds are written to the shared folder, so a
    lost executor costs one round. Links to NULL and to a node itself are ignored.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = write_table(pairs, f"{folder}/0")
    state, before, number = _state(pairs), None, 0
    while state != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        larger = pairs.join(least, F.col("b") == F.col("n")).filter("a <> m").select("a", F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        smaller = (larger.join(low, F.col("a") == F.col("n"))
                   .select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")))
        number += 1
        pairs = write_table(smaller.distinct(), f"{folder}/{number}")
        before, state = state, _state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _state(pairs: DataFrame) -> tuple:
    """Tells two sets of pairs apart."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a").cast("bigint"))).first())
