"""SentencePiece ids of whole texts, each piece with the bytes of the text that it stands for.

A model normalises a text before it cuts it into pieces. Here the text goes through the
model's compiled character map first: at every place the longest sequence that the map
knows is replaced, and each resulting byte remembers where in the text it came from. The
normalised text is then cut by the model, word by word, as no piece reaches from a letter
into the next word; the lengths of the pieces lead back to places in the text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from almoner.llm.tokens import Remembered, by_size

SPACE = "▁"
"""Stands for a space in pieces."""
_SPACE_BYTES = np.frombuffer(SPACE.encode(), np.uint8)
_WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_USER_DEFINED, _BYTE = 4, 6


def model_file(name: str, folder: str | None = None) -> bytes:
    """The model ``name`` from ``folder`` or the folder that the environment variable
    TOKENIZER_DIR names. Tasks get its content, so the file need only exist where the job is started."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


class CharacterMap:
    """Replacements of byte sequences, compiled into a double-array trie.

    The compiled form is the trie's size, its 32-bit units, and the replacements, each
    ended by a zero byte. A unit has the byte that leads to it, the distance to its
    children, and whether a sequence ends there.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self._texts = compiled[4 + size:]
        # An ASCII character that begins longer sequences only needs a look if another kind of
        # character follows, unless the map has it alone or before ASCII.
        looked_up = bytes(c for c in range(128) if self.longest(bytes([c]), 0)[0] or any(self._leads(c, d) for d in range(128)))
        single = b"[" + re.escape(looked_up) + b"]|" if looked_up else b""
        self._places = re.compile(single + rb"[\x00-\x7f]?[\xc0-\xff]")

    def _child(self, at: int, byte: int) -> int | None:
        """The place of a unit's child."""
        unit = self._units[at]
        place = at ^ ((unit >> 10) << ((unit & 512) >> 6)) ^ byte
        return place if self._units[place] & 0x800000FF == byte else None

    def _leads(self, first: int, second: int) -> bool:
        place = self._child(0, first)
        return place is not None and self._child(place, second) is not None

    def longest(self, text: bytes, start: int) -> tuple[int, bytes]:
        """Length and replacement of the longest known sequence at ``start``; (0, b"") if there is none."""
        at, found = 0, (0, b"")
        for i in range(start, len(text)):
            place = self._child(at, text[i])
            if place is None:
                break
            at, unit = place, self._units[place]
            if unit >> 8 & 1:
                value = self._units[at ^ ((unit >> 10) << ((unit & 512) >> 6))] & 0x7FFFFFFF
                found = i + 1 - start, self._texts[value:self._texts.index(b"\0", value)]
        return found

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text with all replacements, and for each of its bytes the place in ``text`` it comes from."""
        parts, places, done, at = [], [], 0, 0
        while match := self._places.search(text, at):
            at = match.start()
            length, new = self.longest(text, at)
            if length:
                parts += [text[done:at], new]
                places += [np.arange(done, at), np.full(len(new), at)]
                at = done = at + length
            else:
                at += 1
        parts.append(text[done:])
        places.append(np.arange(done, len(text)))
        return np.frombuffer(b"".join(parts), np.uint8), np.concatenate(places)


class PieceEncoder:
    """Ids and byte spans of texts, and texts of ids, by one model.

    The model must fall back to bytes for unknown characters and have no symbols defined by
    its user, as otherwise a piece's text isn't known from its id.
    """

    def __init__(self, model: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if not proto.trainer_spec.byte_fallback or any(p.type == _USER_DEFINED for p in proto.pieces):
            raise ValueError("the model has no byte fallback, or symbols defined by its user")
        self._rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self._suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self._map = CharacterMap(self._rules.precompiled_charsmap) if self._rules.precompiled_charsmap else None
        self._lengths = np.array([1 if p.type == _BYTE else len(p.piece.encode()) for p in proto.pieces])
        # The same pieces for texts that are normalised already.
        proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
        self._cutter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        across = re.compile(f"[^{SPACE}]{SPACE}")
        self._by_word = not any(across.search(p.piece) for p in proto.pieces)
        self._words = Remembered()

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text as the model sees it. The array has the place in the UTF-8 text that
        each byte comes from, and last the place where the text ends."""
        source = text.encode()
        if self._map:
            new, places = self._map.apply(source)
        else:
            new, places = np.frombuffer(source, np.uint8), np.arange(len(source))
        start, end = 0, len(source)
        space = new == 32
        if self._rules.remove_extra_whitespaces:
            keep = ~space
            keep[1:] |= ~space[:-1]
            if keep.any() and not keep[0]:
                start = places[np.argmax(keep)]
            new, places, space = new[keep], places[keep], space[keep]
        if not source:
            return b"", np.array([end])
        mark = _SPACE_BYTES if self._rules.escape_whitespaces else np.array([32], np.uint8)
        if self._rules.escape_whitespaces:
            widths = np.where(space, len(mark), 1)
            new, places = np.repeat(new, widths), np.repeat(places, widths)
            new[np.repeat(space, widths)] = np.tile(mark, np.count_nonzero(space))
        if self._rules.add_dummy_prefix and not self._suffix:
            new, places = np.concatenate((mark, new)), np.concatenate((np.full(len(mark), start), places))
        if self._rules.remove_extra_whitespaces:
            while len(new) and (new[-len(mark):] == mark).all():
                end, new, places = places[-len(mark)], new[:-len(mark)], places[:-len(mark)]
        if self._rules.add_dummy_prefix and self._suffix:
            new, places = np.concatenate((new, mark)), np.concatenate((places, np.full(len(mark), end)))
        return new.tobytes(), np.append(places, end)

    def _cut(self, pieces: list[str]) -> Iterator[bytes]:
        """The ids of pieces of normalised text."""
        return (np.array(ids, "<i4").tobytes() for ids in self._cutter.encode(pieces, num_threads=1))

    def _by_words(self, normalised: str) -> bytes:
        self._words.trim()
        words = _WORD.findall(normalised)
        new = [word for word in set(words) if word not in self._words]
        if not new:
            return b"".join(map(self._words.__getitem__, words))
        known, found = self._words, {word: self._words.keep(word, ids) for word, ids in zip(new, self._cut(new))}
        if any(word not in known for word in new):
            known = {word: found.get(word) or self._words[word] for word in words}
        return b"".join(map(known.__getitem__, words))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the start and end of each piece's bytes in the UTF-8 text; None counts as empty."""
        normalised, places = self.normalise(text or "")
        shown = normalised.decode()
        ids = np.frombuffer(self._by_words(shown) if self._by_word else next(self._cut([shown])), "<i4")
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        return ids, places[ends - lengths], places[ends]

    def decode(self, ids: list[int]) -> str:
        """The library's text of the ids."""
        return self._library.decode(ids)


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this process for a model, with the words it remembers."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", decode: bool = False) -> DataFrame:
    """``doc_id, ids, starts, ends``: piece i of a document is ``ids[i]`` and stands for the
    bytes from ``starts[i]`` up to ``ends[i]`` of its UTF-8 text.

    Ids are those of the library, without marks for begin and end. A space that the model
    adds, and bytes beyond the first of a character's replacement, have empty spans. NULL and
    empty texts have no pieces; other columns are ignored. With ``decode``, the column
    ``decoded`` has the text that the ids give back, without another pass.
    """
    columns = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decode

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_encoder(model)
        for batch in by_size(batches, "text", 4_000_000):
            found = [own.encode(t) for t in batch["text"].to_pylist()]
            offsets = pa.array(np.cumsum([0, *(len(ids) for ids, _, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part), pa.int32())) for part in zip(*found)]
            if decode:
                lists.append(pa.array([own.decode(ids.tolist()) for ids, _, _ in found], pa.string()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "ids", "starts", "ends", "decoded"][:1 + len(lists)])

    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, columns)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, text``: the text of each document's ids. NULL and empty lists give an empty text."""
    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([some["doc_id"], some["ids"], pa.array([own.decode(ids or []) for ids in some["ids"].to_pylist()], pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id bigint, ids array<int>, text string")
