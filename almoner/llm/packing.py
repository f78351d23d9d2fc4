"""Packing documents into training sequences without changing their order.

A stream of documents is cut into windows of at most ``width`` tokens. Cuts fall at
ends of documents or sentences, where dynamic programming finds the cheapest set: a
window costs its padding, and a cut inside a document costs a penalty. A queue that
keeps the smallest cost within reach makes every step constant work.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.tokens import encoded, encoder

WIDTH = 2048
SENTENCE_PENALTY = 2
"""Padding tokens that leaving a document whole at a cut is worth."""
WORD_PENALTY = 64
"""The same for a sentence; only sentences longer than a window are ever cut."""
_SEGMENT = 1 << 20
"""Tokens that one run of the dynamic programme looks at; its last window goes on into the next."""


@lru_cache(maxsize=2)
def _sentence_ends(definition: str) -> np.ndarray:
    """By token id: whether the token's text ends a sentence or line."""
    own = encoder(definition)
    texts = (own.tokenizer.decode([i], skip_special_tokens=False) for i in range(own.size))
    return np.array([t.rstrip(" ")[-1:] in (".", "!", "?", "\n", "。") for t in texts])


def best_cuts(places: np.ndarray, penalties: np.ndarray, width: int = WIDTH) -> list[int]:
    """The cheapest cuts of a stream, as positions from the first after 0 to the last place.

    ``places`` ascend to the end of the stream, at most ``width`` apart; a cut at a
    place costs its penalty, a window the tokens it lacks to ``width``.
    """
    spots, fees = [0, *places.tolist()], [0, *penalties.tolist()]
    cost, back = [0] * len(spots), [0] * len(spots)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost + place, number), costs ascending
    for j in range(1, len(spots)):
        here = spots[j]
        while spots[queue[0][1]] < here - width:
            queue.popleft()
        best, back[j] = queue[0]
        cost[j] = best + width - here + fees[j]
        value = cost[j] + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(spots) - 1
    while j:
        cuts.append(spots[j])
        j = back[j]
    return cuts[::-1]


def _places(lengths: np.ndarray, ends: np.ndarray, width: int, sentence: int, word: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream may be cut, and at what penalty. ``ends`` are the sentences' ends."""
    documents = np.cumsum(lengths)
    spots = np.union1d(documents, ends)
    gaps = np.diff(spots, prepend=0)
    # Within a sentence longer than a window: every ``width`` tokens.
    long = np.flatnonzero(gaps > width)
    inner = [np.arange(spots[i] - gaps[i] + width, spots[i], width) for i in long]
    every = np.union1d(spots, np.concatenate(inner)) if inner else spots
    fees = np.where(np.isin(every, spots, assume_unique=True), sentence, word)
    fees[np.isin(every, documents)] = 0
    return every.astype(np.int64), fees


def pack_documents(docs: DataFrame, definition: str, end_id: int | None = None, width: int = WIDTH,
                   sentence_penalty: int = SENTENCE_PENALTY, word_penalty: int = WORD_PENALTY,
                   key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence: ``doc_id, start`` (the document's
    ids before it), ``length, ids_crc32, doc_tokens, sequence_id, offset`` (its place in
    the sequence), and ``ids`` if asked for.

    Documents keep the order in which Spark reads them; each partition is a stream of
    its own. A NULL text counts as empty: with an end id it is one token, without one
    it has no piece. NULL and repeated document ids are packed like any other.
    """
    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int | None, int, int, bytes]] = []  # document, its ids before, all its ids, ids
        tokens = 0

        def cut(last: bool) -> pa.RecordBatch:
            nonlocal sequence, held, tokens
            lengths = np.array([len(x[3]) // 4 for x in held], dtype=np.int64)
            ids = np.frombuffer(b"".join(x[3] for x in held), "<u4")
            cuts = best_cuts(*_places(lengths, np.flatnonzero(_sentence_ends(definition)[ids]) + 1, width, sentence_penalty, word_penalty), width)
            if not last and len(cuts) > 1:
                cuts.pop()
            rows, rest, at, k, begun = [], [], 0, 0, 0
            for doc, start, whole, own in held:
                done, size = 0, len(own) // 4
                while done < size and k < len(cuts):
                    n = min(size - done, cuts[k] - at)
                    part = own[4 * done:4 * (done + n)]
                    rows.append((doc, start + done, n, zlib.crc32(part), whole, sequence, at - begun, *([np.frombuffer(part, "<u4")] if with_ids else [])))
                    done, at = done + n, at + n
                    if at == cuts[k]:
                        k, sequence, begun = k + 1, sequence + 1, at
                if done < size:
                    rest.append((doc, start + done, whole, own[4 * done:]))
            held, tokens = rest, sum(len(x[3]) // 4 for x in rest)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch, ids in encoded(batches, definition, end_id):
            for doc, own in zip(batch["doc_id"].to_pylist(), ids):
                if own:
                    held.append((doc, 0, len(own) // 4, own))
                    tokens += len(own) // 4
                if tokens >= _SEGMENT:
                    yield cut(False)
        if held:
            yield cut(True)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.list_(pa.int64())] * with_ids
    schema = ", ".join(f"{n} bigint" for n in names[:7]) + ", ids array<bigint>" * with_ids
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(pieces, schema)
