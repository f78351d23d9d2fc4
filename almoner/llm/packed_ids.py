"""Token ids in fixed-width bit packing, in ascending order of document id.

A table of ids is a Parquet folder of blocks. A block holds whole documents, about
65,536 ids, each id in the least bits that the vocabulary needs, lowest bit first.
Beside the bits it has its documents' ids and lengths, its range of document ids
(for random access) and the number of ids before it in its part of the order, so
blocks are read, skipped and unpacked independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.llm.tokens import encoded, encoder

BLOCK_IDS = 65_536

_BLOCK = pa.schema([("part", pa.int32()), ("before", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                    ("n_ids", pa.int64()), ("bits", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])
_BLOCK_DDL = ("part int, before bigint, first_doc bigint, last_doc bigint, n_ids bigint, bits int, "
              "doc_ids array<bigint>, lengths array<bigint>, payload binary")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned ids in ``bits`` bits each, lowest bit first, padded to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(spread.astype(np.uint8), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, n: int, start: int = 0) -> np.ndarray:
    """``n`` ids from number ``start`` on."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", n, start * bits // 8).astype("<u4")
    first = start * bits // 8
    some = np.frombuffer(payload, np.uint8)[first:-(-(start + n) * bits // 8)]
    spread = np.unpackbits(some, bitorder="little")[start * bits - 8 * first:][:n * bits].reshape(n, bits)
    return spread.astype("<u4") @ (np.uint32(1) << np.arange(bits, dtype="<u4"))


def write_ids(docs: DataFrame, path: str, definition: str, end_id: int | None = None, key: str = "doc_id",
              text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts, append ``end_id`` to each if given, and write the table of ids.

    NULL and empty texts have no ids but the end id. A NULL document id comes first;
    rows that repeat an id are ordered by text. An empty table gives an empty folder
    that reads as no rows. The folder at ``path`` must not exist yet.
    """
    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, docs_, held = TaskContext.get().partitionId(), 0, [], []
        bits = max(1, (max(encoder(definition).size - 1, end_id or 0)).bit_length())

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            known = [d for d in docs_ if d is not None]
            row = {"part": part, "before": before, "first_doc": min(known, default=None), "last_doc": max(known, default=None),
                   "n_ids": len(ids), "bits": bits, "doc_ids": docs_, "lengths": [len(x) // 4 for x in held], "payload": pack(ids, bits)}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK)

        size = 0
        for batch, ids in encoded(batches, definition, end_id):
            for doc, own in zip(batch["doc_id"].to_pylist(), ids):
                docs_.append(doc)
                held.append(own)
                size += len(own) // 4
                if size >= block_ids:
                    yield block()
                    before, size, docs_, held = before + size, 0, [], []
        if docs_:
            yield block()

    ordered = (docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(blocks, _BLOCK_DDL).write.parquet(path)


def _blocks(spark: SparkSession, path: str, between: tuple[int, int] | None) -> DataFrame:
    """The blocks, each with ``start``: the ids of the whole table before it."""
    table = spark.read.schema(_BLOCK_DDL).parquet(path)
    # One row for each part that was written, so one task sums them all.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy(F.col("part").alias("_part")).agg(F.sum("n_ids").alias("_n"))
    earlier = F.broadcast(parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    if between:
        table = table.filter((F.col("last_doc") >= between[0]) & (F.col("first_doc") <= between[1]))
    return (table.join(earlier, F.col("part") == F.col("_part"))
            .select((F.col("_before") + F.col("before")).alias("start"), "bits", "n_ids", "doc_ids", "lengths", "payload"))


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Of each block: the documents' ids, their starts and lengths, and their token ids."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            ids = unpack(row["payload"], row["bits"], row["n_ids"])
            yield row["doc_ids"], row["start"] + ends - lengths, lengths, np.split(ids, ends[:-1])


def read_ids(spark: SparkSession, path: str, between: tuple[int, int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of all documents, or of those whose id lies
    ``between`` two ids; blocks without any of them are not read."""
    def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, lengths, ids in _documents(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(starts), pa.array(lengths), pa.array(ids, pa.list_(pa.int64()))],
                ["doc_id", "start", "n_tokens", "ids"])

    rows = _blocks(spark, path, between).mapInArrow(unpacked, "doc_id bigint, start bigint, n_tokens bigint, ids array<bigint>")
    return rows.filter(F.col("doc_id").between(*between)) if between else rows


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the checksum is over the ids as
    little-endian unsigned 32-bit integers."""
    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, starts, lengths, ids in _documents(batches):
            sums = [zlib.crc32(x.tobytes()) for x in ids]
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts), pa.array(lengths), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _blocks(spark, path, None).mapInArrow(summed, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
