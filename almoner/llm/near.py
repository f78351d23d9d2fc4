"""Join of near-identical texts on the Jaccard similarity of their word shingles.

A text's shingles are hashed into groups, and the counts of its groups are a point.
Two texts share at most the sum, over all groups, of the smaller count. An R-tree
over the points carries that bound to whole nodes, and only pairs that pass it
compare their shingles.

One tree over a whole corpus would have to sit in one place. What can't link is therefore
told apart first, without loss. A text that shares too few shingles with all others
together has no link at all, which settles nearly every text. Of the others, a linked pair
has one of both texts' rarest shingles in common, as they can't differ in more than those.
Texts connected by such shingles form a family, and each family has its own tree. Passages
that very many texts share are common shingles, so they connect no families.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.operators.components import connected_components
from almoner.llm.shingles import BITS, from_bytes, shingle_set, to_bytes
from almoner.llm.tokens import by_size
from almoner.plans.workspace import new_run_dir, write_table

GROUPS = 64
LEAF = 32
BROADCAST_ROWS = 2_000_000
"""Most sets whose numbers are sent to every executor (some 60 MB); more are joined by a shuffle."""
TILE = 4_000_000
"""Most shingles that one tree holds (some 50 MB). Larger families are split into ranges of
set sizes, and ranges that are still larger are joined tile by tile."""
RANGE = 2_000_000
"""About how many shingles a task compares at a time when it looks for shared ones."""

MOST_TASKS = 10_000

_SETS = "doc_id bigint, text_hash bigint, node bigint, n_shingles bigint, shingles binary"


def shingle_sets(docs: DataFrame, words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_hash, node, n_shingles, shingles``. ``node`` is a 63-bit hash of the set, so copies
    are one node from the start; those that follow another nearby leave out the shingles."""
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", 8_000_000):
            rows, seen = [], set()
            for doc, text_hash, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text_hash", "text"))):
                stored = to_bytes(shingle_set(own, words))
                node = int.from_bytes(blake2b(stored, digest_size=8).digest()) >> 1
                rows.append((doc, text_hash, node, len(stored) // 6, None if node in seen else stored))
                seen.add(node)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                                             ["doc_id", "text_hash", "node", "n_shingles", "shingles"])

    wanted = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return wanted.mapInArrow(sets, _SETS)


def _deal(sets: DataFrame, ranges: int) -> DataFrame:
    """All shingles of the same range of hashes in one place, sorted by range: the ``keys`` (32
    bits of each hash), and the ``nodes`` they come from, with ``counts`` and ``limits``."""
    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "shingles", 3_000_000):
            flat = from_bytes(b"".join(batch["shingles"].to_pylist()))
            row = np.repeat(np.arange(batch.num_rows), pc.binary_length(batch["shingles"]).to_numpy() // 6)
            part = ((flat >> np.uint64(24)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            part, row, keys = part[order], row[order], flat[order].astype("<u4")
            # Runs of one set's shingles within a range.
            starts = np.flatnonzero(np.concatenate(([True], (part[1:] != part[:-1]) | (row[1:] != row[:-1]))))
            counts = np.diff(np.append(starts, len(part))).astype("<u4")
            nodes, limits = (batch[c].to_numpy()[row[starts]] for c in ("node", "most"))
            found, first = np.unique(part[starts], return_index=True)
            cuts = [*first.tolist(), len(starts)]
            at = [*starts[first].tolist(), len(keys)]
            blobs = [[x[i:j].tobytes() for i, j in zip(where, where[1:])] for x, where in
                     ((keys, at), (nodes.astype("<i8"), cuts), (counts, cuts), (limits.astype("<i4"), cuts))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *[pa.array(x, pa.binary()) for x in blobs]],
                                             ["range", "keys", "nodes", "counts", "limits"])

    if "most" not in sets.columns:
        sets = sets.withColumn("most", F.lit(0))
    rows = sets.select("node", "shingles", F.col("most").cast("int")).mapInArrow(dealt, "range int, keys binary, nodes binary, counts binary, limits binary")
    # About one range for each task; beyond MOST_TASKS, ranges come in small rows and pass one after another.
    tasks = max(min(ranges, MOST_TASKS), int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, "range").sortWithinPartitions("range")


def _ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Of each range: the node and the limit of every shingle, its number among the range's distinct
    ones, and the rarity of those: 0 for a shingle of one set only, and one more for each doubling."""
    def one(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys, nodes, counts, limits = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*rows), ("<u4", "<i8", "<u4", "<i4")))
        # Copies may have been stored more than once, but are one set.
        new = np.zeros(len(nodes), dtype=bool)
        new[np.unique(nodes, return_index=True)[1]] = True
        keys, counts = keys[np.repeat(new, counts)], counts[new]
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sets = np.diff(np.append(starts, len(keys)))
        number = np.empty(len(keys), np.int32)
        number[order] = np.repeat(np.arange(len(sets), dtype=np.int32), sets)
        del keys, order, starts
        return np.repeat(nodes[new], counts), np.repeat(limits[new], counts), number, np.ceil(np.log2(sets)).astype(np.int32)

    current, rows = None, []
    for batch in batches:
        for own, *row in zip(*(batch[c].to_pylist() for c in ("range", "keys", "nodes", "counts", "limits"))):
            if own != current and rows:
                yield one(rows)
                rows = []
            current = own
            rows.append(row)
    if rows:
        yield one(rows)


def _shared(sets: DataFrame, ranges: int) -> DataFrame:
    """``node, rarity, n``: how many shingles of each set other sets have, too, by rarity."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, _, number, rarity in _ranges(batches):
            rarity = rarity[number]
            node, rarity = node[rarity > 0], rarity[rarity > 0]
            order = np.lexsort((rarity, node))
            node, rarity = node[order], rarity[order]
            starts = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (rarity[1:] != rarity[:-1])))) if len(node) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(node[starts]), pa.array(rarity[starts]), pa.array(np.diff(np.append(starts, len(node))))],
                                             ["node", "rarity", "n"])

    return _deal(sets, ranges).mapInArrow(counted, "node bigint, rarity int, n bigint").groupBy("node", "rarity").agg(F.sum("n").alias("n"))


def _candidates(sets: DataFrame, percent: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """The sets that may have a link, and links ``a, b`` that connect all those sharing one of their rarest shingles."""
    def met(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, limit, number, rarity in _ranges(batches):
            near = (rarity[number] > 0) & (rarity[number] <= limit)
            node, number = node[near], number[near]
            order = np.lexsort((node, number))
            node, number = node[order], number[order]
            new = np.concatenate(([True], number[1:] != number[:-1])) if len(node) else np.zeros(0, bool)
            first = node[np.maximum.accumulate(np.where(new, np.arange(len(node)), 0))]
            links = np.unique(np.stack((node, first))[:, node != first], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    def ranges(of: DataFrame) -> int:
        return 1 + (of.agg(F.sum("n_shingles")).first()[0] or 0) // RANGE

    # All that a set has in common with a linked one is at least this part of it.
    enough = F.ceil(F.col("n_shingles") * percent / 100)
    whole = sets.filter("n_shingles > 0 AND shingles IS NOT NULL").select("node", "n_shingles", "shingles")
    common = _shared(whole, ranges(whole)).groupBy("node").agg(F.sum("n").alias("n"))
    close = whole.select("node", "n_shingles").join(common, "node").filter(F.col("n") >= enough).select("node").distinct()
    close = write_table(close, f"{folder}/close")
    if close.count() <= BROADCAST_ROWS:
        close = F.broadcast(close)
    some = write_table(whole.join(close, "node", "left_semi").dropDuplicates(["node"]), f"{folder}/some")

    # The rarest shingles, one more than a linked set can lack, are those up to a rarity.
    number = ranges(some)
    shared = _shared(some, number).join(some.select("node", "n_shingles"), "node")
    up = Window.partitionBy("node").orderBy("rarity").rowsBetween(Window.unboundedPreceding, -1)
    rarer = F.col("n_shingles") - F.sum("n").over(Window.partitionBy("node")) + F.coalesce(F.sum("n").over(up), F.lit(0))
    most = (shared.select("node", "rarity", (rarer < F.col("n_shingles") - enough + 1).alias("needed")).filter("needed")
            .groupBy("node").agg(F.max("rarity").alias("most")))
    limited = some.join(most, "node", "left").withColumn("most", F.coalesce("most", F.lit(0)))
    return some, _deal(limited, number).mapInArrow(met, "a bigint, b bigint")


class PointTree:
    """An R-tree of points of group counts, packed in the order of set sizes and then of counts.

    Every node holds up to :data:`LEAF` points or nodes, with their largest counts and their
    range of sizes.
    """

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        sizes = np.array([len(s) for s in sets])
        flat = np.concatenate(sets)
        group = (flat >> np.uint64(BITS - 6)).astype(np.int64) + np.repeat(np.arange(len(sets)) * GROUPS, sizes)
        points = np.bincount(group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
        self.order = np.lexsort((*points.T[:4], sizes))
        self.sets, self.sizes = [sets[i] for i in self.order], sizes[self.order]
        # From the points up to the root: largest counts, least and largest size.
        self.levels = [(points[self.order], self.sizes, self.sizes)]
        while len(self.levels[-1][0]) > 1:
            tops, least, most = self.levels[-1]
            starts = np.arange(0, len(tops), LEAF)
            self.levels.append((np.maximum.reduceat(tops, starts), least[starts], np.maximum.reduceat(most, starts)))

    def within_reach(self, i: int) -> np.ndarray:
        """The later points whose texts may be similar enough to that of point ``i``."""
        size, point, part = self.sizes[i], self.levels[0][0][i], 100 + self.percent
        open_ = np.zeros(1, dtype=np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            tops, least, most = self.levels[level]
            if level < len(self.levels) - 1:
                open_ = (open_[:, None] * LEAF + np.arange(LEAF)).ravel()
                open_ = open_[(open_ >= i // LEAF ** level) & (open_ < len(tops))]
            bound = np.minimum(tops[open_], point).sum(axis=1)
            open_ = open_[(bound * part >= self.percent * (size + least[open_])) & (self.percent * least[open_] <= 100 * size)
                          & (self.percent * size <= 100 * most[open_])]
        return open_[open_ > i]

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of similar sets that connect all sets that links connect, as numbers in the given order.

        A pair already connected is not compared: its link would tell nothing new.
        """
        root = np.arange(len(self.sets))
        for i, own in enumerate(self.sets):
            near = self.within_reach(i)
            near = near[root[near] != root[i]]
            while len(near):
                # In growing steps: one link may connect most of the others.
                some, near = near[:64], near[64:]
                flat = np.concatenate([self.sets[j] for j in some])
                hit = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
                shared = np.add.reduceat(hit, np.cumsum(self.sizes[some]) - self.sizes[some])
                for j in some[shared * 100 >= self.percent * (self.sizes[i] + self.sizes[some] - shared)]:
                    if root[j] != root[i]:
                        root[root == root[j]] = root[i]
                        yield int(self.order[i]), int(self.order[j])
                near = near[root[near] != root[i]]


def _links(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Verified links that connect what all links connect, from one tree per cluster."""
    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search() -> pa.RecordBatch:
            pairs = [(nodes[i], nodes[j]) for i, j in PointTree(held, percent).links()]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        block, nodes, held = None, [], []
        for batch in batches:
            for own, node, stored in zip(zip(*(batch[c].to_pylist() for c in ("component", "sizes", "i", "j"))), batch["node"].to_pylist(), batch["shingles"].to_pylist()):
                if own != block and held:
                    yield search()
                    nodes, held = [], []
                block = own
                nodes.append(node)
                held.append(from_bytes(stored))
        if held:
            yield search()

    # Linked sets are of the same range of sizes or of neighbouring ones, as a range is a
    # little wider than sizes can differ. So a range holds its own sets and those below it.
    number = F.floor(F.log("n_shingles") / math.log(101 / percent))
    ranges = F.explode(F.when(F.col("n") <= TILE, F.array(F.lit(0))).otherwise(F.array(number, number + 1))).alias("sizes")
    member = clusters.join(sets.select("node", "n_shingles"), "node")
    ranged = (member.join(member.groupBy("component").agg(F.sum("n_shingles").alias("n")), "component")
              .select("component", "node", "n_shingles", ranges))
    # A range beyond one tile is dealt into tiles, and each pair of tiles is a block.
    size = ranged.groupBy("component", "sizes").agg(F.sum("n_shingles").alias("n"))
    tiles = F.ceil(F.col("n") / TILE * 2).cast("int")
    own = F.when(F.col("n") <= TILE, 0).otherwise(F.pmod(F.xxhash64("node"), tiles)).cast("int")
    other = F.explode(F.when(F.col("n") <= TILE, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), tiles - 1))).alias("other")
    blocks = (ranged.join(size, ["component", "sizes"]).select("component", "sizes", "node", own.alias("own"), other)
              .select("component", "sizes", "node", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    if blocks.count() <= BROADCAST_ROWS:
        blocks = F.broadcast(blocks)
    return (sets.select("node", "shingles").join(blocks, "node").repartition("component", "sizes", "i", "j")
            .sortWithinPartitions("component", "sizes", "i", "j").mapInArrow(joined, "a bigint, b bigint"))


def _members(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component`` of every row; linked rows have the same component."""
    folder = new_run_dir(docs.sparkSession, "near")
    sets = write_table(shingle_sets(docs, words, key, text), f"{folder}/sets")
    some, candidates = _candidates(sets, percent, folder)
    groups = connected_components(_links(some, connected_components(candidates), percent))
    return sets.select("doc_id", "text_hash", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_groups(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent``; ``component_id`` is the smallest id that links
    lead to, the document's own included. A NULL or empty text has no shingles and no
    link. Rows that repeat an id are documents of their own; a group whose ids are all
    NULL has a NULL component.
    """
    member = _members(docs, words, percent, key, text)
    least = member.groupBy("component").agg(F.min("doc_id").alias("least"))
    return member.join(least, "component").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each group of linked ones, that of the smallest id; all
    columns as they are.

    NULL ids give way to any other id. Rows are told apart by id and text, so other texts
    under a dropped row's id stay. Texts without shingles stay.
    """
    member = _members(docs, words, percent, key, text).filter("n_shingles > 0")
    rows = member.groupBy("component", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = rows.groupBy("component").agg(F.min(row).alias("first"), F.sum("n").alias("size")).filter("size > 1")
    surplus = (rows.join(first, "component").select("doc_id", "text_hash", "n", (row == F.col("first")).alias("kept"))
               .filter("NOT kept OR n > 1"))
    surplus = write_table(surplus, f"{new_run_dir(docs.sparkSession, 'near')}/surplus")

    def same(found: DataFrame) -> Column:
        return docs[key].cast("bigint").eqNullSafe(found["doc_id"]) & (F.xxhash64(docs[text]) == found["text_hash"])

    stay = docs.join(surplus, same(surplus), "left_anti")
    repeated = surplus.filter("kept")
    if repeated.isEmpty():
        return stay
    # The row to keep is there more than once, with the same id and text.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    once = docs.join(repeated, same(repeated), "left_semi").groupBy(F.col(key), F.xxhash64(text)).agg(F.first(whole).alias("_row"))
    return stay.unionByName(once.select("_row.*"))
