"""The trie of conversation prefixes: which openings conversations share, and what that saves.

Every distinct sequence of first turns is a node, known by its depth and a 128-bit
hash. A conversation's path is one row per turn, cut into bands of :data:`BAND` depths,
so that neither a very long conversation nor a very common opening meets in one task.

Sums over subtrees go up band by band. Every node is spread to its ancestors within its
band only. The roots of the bands, with the sums of their own bands, are then a trie of
a sixteenth of the depth, summed the same way; each complete root's total finally goes to
its ancestors in the band above. So a node is copied sixteen times at most, and the number
of steps grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.plans.workspace import new_run_dir, write_table

BAND = 16
CHUNK_IDS = 50_000

_NODE = ["depth", "hi", "lo"]


def place_turns(turns: DataFrame, *keep: Column) -> DataFrame:
    """``conv_id, place`` and the columns ``keep`` of every turn; places count from 1.

    Turns are ordered by ``turn``, NULL first, then by role and text where numbers repeat.
    The turns are sorted in ranges, and a place is the one within its range plus the
    conversation's turns in earlier ranges, so a conversation may span many tasks.
    """
    order = ["conv_id", "turn", "role", "text"]
    ranged = turns.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions(*order)
    stored = write_table(ranged.select("conv_id", F.monotonically_increasing_id().alias("_at"), *keep), f"{new_run_dir(turns.sparkSession, 'turns')}/turns")
    # The number's upper bits are those of the range.
    part = F.shiftright("_at", 33).alias("_part")
    spans = stored.groupBy("conv_id", part).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("conv_id").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return (stored.withColumn("_part", part).join(spans, ["conv_id", "_part"])
            .withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, hi, lo, up_hi, up_lo, chars``: the nodes that each conversation passes,
    the root included, each with its parent's hash and the length of its last text."""
    placed = place_turns(turns, F.xxhash64("role", "text").alias("_a"), F.xxhash64("text", F.lit(1), "role").alias("_b"), F.char_length("text").alias("chars"))
    steps = placed.select("conv_id", F.col("place").alias("depth"), F.floor(F.col("place") / BAND).alias("_band"), "chars",
                          F.xxhash64("_a", "place").alias("_x"), F.xxhash64("_b", "place").alias("_y"))
    # A node's hash combines those of its turns and their places: within the band, then with all bands before it.
    so_far = Window.partitionBy("conv_id", "_band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = (steps.groupBy("conv_id", "_band").agg(F.bit_xor("_x").alias("_x"), F.bit_xor("_y").alias("_y"))
             .select("conv_id", "_band", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"_before{c}") for c in ("_x", "_y")]))
    nodes = (steps.select("*", F.bit_xor("_x").over(so_far).alias("_in_x"), F.bit_xor("_y").over(so_far).alias("_in_y")).join(bands, ["conv_id", "_band"])
             .withColumns({"hi": F.col("_in_x").bitwiseXOR(F.col("_before_x")), "lo": F.col("_in_y").bitwiseXOR(F.col("_before_y"))})
             .select("conv_id", "depth", "hi", "lo", F.col("hi").bitwiseXOR(F.col("_x")).alias("up_hi"), F.col("lo").bitwiseXOR(F.col("_y")).alias("up_lo"), "chars"))
    none = F.lit(0).cast("bigint")
    root = conversations.select("conv_id", none.alias("depth"), none.alias("hi"), none.alias("lo"), none.alias("up_hi"), none.alias("up_lo"), F.lit(0).alias("chars"))
    return root.unionByName(nodes)


def _spread(items: DataFrame) -> DataFrame:
    """``leaves, saved`` of each node: its own and those of the nodes below it in its band."""
    down = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = items.select("own", "band", "leaves", "saved", F.collect_list(F.struct(*_NODE)).over(down).alias("above")).filter("own")
    return (above.select("band", "leaves", "saved", F.explode("above").alias("node")).select("band", "leaves", "saved", "node.*")
            .filter(F.floor(F.col("depth") / BAND) == F.col("band")).groupBy(*_NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))


def _subtree_sums(paths: DataFrame, deepest: int, folder: str) -> DataFrame:
    """``depth, hi, lo, leaves, saved``, summed over each node's subtree.

    ``paths`` has every node that a conversation passes, and marks it as its ``own`` in one
    conversation, which has the node's values.
    """
    items = paths.withColumn("band", F.floor(F.col("depth") / BAND))
    if deepest >= BAND:
        roots = paths.filter(F.col("depth") % BAND == 0)
        own = roots.filter("own").drop("leaves", "saved")
        lifted = own.join(_spread(items), _NODE).unionByName(roots.filter("NOT own")).withColumn("depth", (F.col("depth") / BAND).cast("bigint"))
        whole = _subtree_sums(write_table(lifted, f"{folder}/{deepest}"), deepest // BAND, folder).withColumn("depth", F.col("depth") * BAND)
        below = own.filter("depth > 0").join(whole, _NODE).withColumn("band", F.floor(F.col("depth") / BAND) - 1)
        items = items.unionByName(below)
    return _spread(items)


def _end_digests(ends: DataFrame) -> DataFrame:
    """``hi, lo, ends_sha256``: the digest of each node's ``conv_id`` values, ascending and comma-joined.

    Ids are joined to long strings in ranges first, so only those pass through one task.
    """
    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids = None, []

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node[0]]), pa.array([node[1]]), pa.array([ids[0]]), pa.array([",".join(map(str, ids))])],
                                              ["hi", "lo", "first", "ids"])

        for batch in batches:
            for hi, lo, conv in zip(*(batch[c].to_pylist() for c in ("hi", "lo", "conv_id"))):
                if ids and (node != (hi, lo) or len(ids) == CHUNK_IDS):
                    yield chunk()
                    ids = []
                node = hi, lo
                ids.append(conv)
        if ids:
            yield chunk()

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, rows = None, None, []
        for batch in batches:
            for hi, lo, ids in zip(*(batch[c].to_pylist() for c in ("hi", "lo", "ids"))):
                if node == (hi, lo):
                    digest.update(f",{ids}".encode())
                else:
                    if node:
                        rows.append((*node, digest.hexdigest()))
                    node, digest = (hi, lo), hashlib.sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["hi", "lo", "ends_sha256"])
                rows = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], ["hi", "lo", "ends_sha256"])

    order = ["hi", "lo", "conv_id"]
    chunks = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, "hi bigint, lo bigint, first bigint, ids string")
    return chunks.repartition("hi", "lo").sortWithinPartitions("hi", "lo", "first").mapInArrow(digests, "hi bigint, lo bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``.

    A node is a distinct sequence of first turns (role and text), from the root without
    turns. ``conv_id`` is the smallest of its ``n_convs`` conversations and names it
    together with ``depth``; ``parent_conv_id`` is that of its parent. ``n_leaves`` counts the
    childless nodes of its subtree, ``saved_tokens`` sums over the subtree how much text
    is not stored again: (``n_convs`` - 1) times the characters of the last turn.
    ``ends_sha256`` covers the conversations that end here.

    ``conversations`` may name further ones, without turns. A NULL role or text counts as
    empty, repeated rows are turns of their own, and rows without a ``conv_id`` belong to no
    conversation and are left out. An empty table has no nodes.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")
    turns = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).filter("conv_id IS NOT NULL")
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("bigint")).filter("conv_id IS NOT NULL"))
    paths = write_table(_paths(turns, ids.distinct()), f"{folder}/paths")
    nodes = paths.groupBy(*_NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("chars").alias("chars"),
                                      F.min("up_hi").alias("up_hi"), F.min("up_lo").alias("up_lo"))
    nodes = write_table(nodes, f"{folder}/nodes")

    up = (F.col("depth") - 1).alias("depth"), F.col("up_hi").alias("hi"), F.col("up_lo").alias("lo")
    children = nodes.filter("depth > 0").groupBy(*up).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hi").alias("up_hi"), F.col("lo").alias("up_lo"), F.col("conv_id").alias("parent_conv_id"))

    values = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    marked = paths.select("conv_id", *_NODE).join(values, ["conv_id", "depth"], "left").withColumn("own", F.col("leaves").isNotNull())
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    sums = _subtree_sums(write_table(marked, f"{folder}/marked"), deepest, folder)
    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.hi", "end.lo")
    return (nodes.join(parents, ["depth", "up_hi", "up_lo"], "left").join(sums, _NODE).join(_end_digests(ends), ["hi", "lo"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
